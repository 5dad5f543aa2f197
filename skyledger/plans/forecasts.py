"""Reports over the typed feed: latest values, hourly and daily summaries,
revisions, coverage and approximate counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.latest import last_row_per_key, latest_non_null_per_key, latest_row_as_of
from skyledger.operators import aggregates as agg
from skyledger.operators import municipal as mun
from skyledger.plans.inputs import typed_feed, TYPED_FEED_SQL
from skyledger.schemas import FORECAST_KEY
from skyledger.session import in_small_tasks
from skyledger.sources.tables import read_table, row_count_bound

# Default local hour for point-in-time questions.
DEFAULT_AS_OF = dt.datetime(2024, 5, 15, 12, 0)

# Arrival order of records: the payload's fetch time, then payload, then position.
ARRIVAL = ["fetched_at", "payload_id", "pos"]


def keyed(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("ides").isNotNull() & F.col("idmun").isNotNull() & F.col("hloc").isNotNull())


def newest_per_forecast(typed: DataFrame, cols: list[str]) -> DataFrame:
    """The newest record of each (state, municipality, hour) by arrival."""
    return last_row_per_key(keyed(typed), FORECAST_KEY, ARRIVAL, cols)


def latest_values_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality name (exact text), the latest hour and each field's
    latest non-null value across all accepted payloads."""
    t = typed_feed(spark, tables_dir).filter(F.col("nmun").isNotNull() & F.col("hloc").isNotNull())
    fields = ["ides", "idmun", "nes", "temp", "probprec", "prec", "hr", "velvien", "desciel"]
    return latest_non_null_per_key(t, ["nmun"], "hloc", ["hloc", *ARRIVAL], fields)


def latest_row_per_municipality(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The most recent whole record per place at or before ``as_of``."""
    cols = ["hloc", "payload_id", "pos", "nmun", "temp", "probprec", "prec", "hr", "desciel"]
    t = keyed(typed_feed(spark, tables_dir))
    return latest_row_as_of(t, ["ides", "idmun"], "hloc", ["fetched_at", "payload_id", "pos"], cols, as_of)


def hourly_avg_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means per place and hour over every accepted forecast, revisions and repeats included."""
    t = keyed(typed_feed(spark, tables_dir))
    return agg.grouped_avg(t, FORECAST_KEY, {"avg_temp": "temp", "avg_probprec": "probprec", "avg_prec": "prec"},
                           count_as="n_records")


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each place-hour forecast changed across payloads."""
    return agg.revisions(keyed(typed_feed(spark, tables_dir)))


def daily_temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily highest, lowest and mean temperature per place from the newest
    forecast of each hour."""
    newest = newest_per_forecast(typed_feed(spark, tables_dir), ["temp"])
    return agg.daily_extremes(newest)


def state_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and hour, from the newest forecast of each place-hour."""
    newest = newest_per_forecast(typed_feed(spark, tables_dir), ["temp", "probprec", "prec"])
    return agg.state_hourly(newest)


def forecast_coverage_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = typed_feed(spark, tables_dir).filter(F.col("hloc").isNotNull())
    rows = row_count_bound(spark, tables_dir, "forecast_records")
    return agg.coverage_by_hour(in_small_tasks(typed, rows, "hloc", "ides", "idmun", "payload_id"))


def approx_municipalities_per_hour(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    return agg.approx_places_by_hour(typed_feed(spark, tables_dir), rsd)


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the newest forecast
    temperatures per state and local day.  ``accuracy`` 1000 bounds the rank
    error by 0.1% of a group's size, well inside 1%, with a small sketch per
    group."""
    newest = newest_per_forecast(typed_feed(spark, tables_dir), ["temp"]).filter(F.col("temp").isNotNull())
    return agg.approx_quantiles(
        newest, [F.col("ides"), F.to_date("hloc").alias("day")], "temp", [0.1, 0.5, 0.9], ["p10", "p50", "p90"], accuracy
    )


def namesake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = typed_feed(spark, tables_dir).filter(
        F.col("nmun").isNotNull() & F.col("ides").isNotNull() & F.col("idmun").isNotNull()
    )
    return agg.namesakes(t)


def forecast_municipal_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mun.coverage(typed_feed(spark, tables_dir), read_table(spark, tables_dir, "municipal_values"))

def forecast_lead_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much temperature forecasts still change as the hour approaches:
    per lead (``nhor``), the mean and largest absolute difference between a
    forecast and the newest forecast of the same place and hour."""
    return agg.lead_drift(keyed(typed_feed(spark, tables_dir)))


# Reference SQL (DuckDB) for the queries above, over the stored tables as views.


def _last_non_null_sql(field: str, order: str) -> str:
    return f"arg_max({field}, {order}) FILTER (WHERE {field} IS NOT NULL) AS {field}"


_BY_NAME_ORDER = "[epoch_us(hloc), epoch_us(fetched_at), payload_id, pos]"

LATEST_VALUES_BY_NAME_SQL = TYPED_FEED_SQL + "SELECT nmun, max(hloc) AS hloc, " + ", ".join(
    _last_non_null_sql(f, _BY_NAME_ORDER)
    for f in ["ides", "idmun", "nes", "temp", "probprec", "prec", "hr", "velvien", "desciel"]
) + " FROM typed WHERE nmun IS NOT NULL AND hloc IS NOT NULL GROUP BY nmun"

LATEST_ROW_PER_MUNICIPALITY_SQL = TYPED_FEED_SQL + """
SELECT ides, idmun, hloc, payload_id, pos, nmun, temp, probprec, prec, hr, desciel FROM (
  SELECT *, row_number() OVER (PARTITION BY ides, idmun
                               ORDER BY hloc DESC, fetched_at DESC, payload_id DESC, pos DESC) AS rn
  FROM keyed WHERE hloc <= TIMESTAMP '2024-05-15 12:00:00')
WHERE rn = 1
"""

HOURLY_AVG_SQL = TYPED_FEED_SQL + """
SELECT ides, idmun, hloc, avg(temp) AS avg_temp, avg(probprec) AS avg_probprec, avg(prec) AS avg_prec,
       count(*) AS n_records
FROM keyed GROUP BY ides, idmun, hloc
"""

FORECAST_REVISIONS_SQL = TYPED_FEED_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ides, idmun, hloc ORDER BY fetched_at, payload_id, pos) AS r_first,
            row_number() OVER (PARTITION BY ides, idmun, hloc ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS r_last
  FROM keyed
)
SELECT ides, idmun, hloc, count(DISTINCT payload_id) AS n_payloads, count(*) AS n_records,
       max(CASE WHEN r_first = 1 THEN temp END) AS first_temp,
       max(CASE WHEN r_last = 1 THEN temp END) AS last_temp,
       min(temp) AS min_temp, max(temp) AS max_temp, min(nhor) AS min_nhor, max(nhor) AS max_nhor
FROM ranked GROUP BY ides, idmun, hloc
"""

DAILY_EXTREMES_SQL = TYPED_FEED_SQL + """
SELECT ides, idmun, CAST(hloc AS DATE) AS day, max(temp) AS max_temp, min(temp) AS min_temp,
       avg(temp) AS avg_temp, count(*) AS n_hours
FROM newest GROUP BY ides, idmun, CAST(hloc AS DATE)
"""

STATE_HOURLY_SQL = TYPED_FEED_SQL + """
SELECT ides, hloc, count(DISTINCT idmun) AS n_municipalities, avg(temp) AS avg_temp,
       avg(probprec) AS avg_probprec, max(prec) AS max_prec
FROM newest GROUP BY ides, hloc
"""

COVERAGE_BY_HOUR_SQL = TYPED_FEED_SQL + """
SELECT hloc,
       count(DISTINCT CASE WHEN ides IS NOT NULL AND idmun IS NOT NULL THEN ides::VARCHAR || ':' || idmun::VARCHAR END)
         AS n_municipalities,
       count(DISTINCT payload_id) AS n_payloads, count(*) AS n_records
FROM typed WHERE hloc IS NOT NULL GROUP BY hloc
"""

NAMESAKE_SQL = TYPED_FEED_SQL + """
SELECT nmun, count(DISTINCT ides::VARCHAR || ':' || idmun::VARCHAR) AS n_places,
       count(DISTINCT ides) AS n_states, count(*) AS n_records
FROM typed WHERE nmun IS NOT NULL AND ides IS NOT NULL AND idmun IS NOT NULL
GROUP BY nmun HAVING count(DISTINCT ides::VARCHAR || ':' || idmun::VARCHAR) >= 2
"""

MUNICIPAL_COVERAGE_SQL = TYPED_FEED_SQL + """
, f AS (
  SELECT ides AS cve_ent, idmun AS cve_mun, count(*) AS n_records
  FROM typed WHERE ides IS NOT NULL AND idmun IS NOT NULL GROUP BY ides, idmun
), m AS (SELECT DISTINCT cve_ent, cve_mun FROM municipal_values)
SELECT f.cve_ent, f.cve_mun, 'forecast_only' AS side, f.n_records FROM f ANTI JOIN m USING (cve_ent, cve_mun)
UNION ALL
SELECT m.cve_ent, m.cve_mun, 'municipal_only', 0 FROM m ANTI JOIN f USING (cve_ent, cve_mun)
"""

LEAD_DRIFT_SQL = TYPED_FEED_SQL + """
, t AS (SELECT * FROM keyed WHERE temp IS NOT NULL AND nhor IS NOT NULL),
final AS (
  SELECT ides, idmun, hloc, arg_max(temp, [epoch_us(fetched_at), payload_id, pos]) AS final_temp
  FROM t GROUP BY ides, idmun, hloc
)
SELECT nhor, count(*) AS n_records, count(DISTINCT (ides, idmun, hloc)) AS n_forecasts,
       avg(abs(temp - final_temp)) AS mean_abs_change, max(abs(temp - final_temp)) AS max_abs_change
FROM t JOIN final USING (ides, idmun, hloc) GROUP BY nhor
"""
