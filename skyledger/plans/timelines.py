"""Forecasts along time: what was known when, gaps to fetch again, spells of
rain; and the directory of the municipalities they belong to."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import whole_hour
from skyledger.operators.common import last_non_null
from skyledger.operators.latest import last_row_per_key
from skyledger.operators.municipal import current_values
from skyledger.plans.forecasts import ARRIVAL, keyed, newest_per_forecast
from skyledger.plans.history import FORECAST_ROWS_SQL, forecast_rows
from skyledger.plans.inputs import typed_feed, TYPED_FEED_SQL
from skyledger.schemas import FORECAST_KEY, PLACE_KEY
from skyledger.session import in_small_tasks
from skyledger.sources.tables import read_table, row_count_bound

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def forecast_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forecast with the period in which it was the current one.  A
    payload that repeats the values before it only prolongs their version."""
    values = ["temp", "probprec", "prec"]
    # Hardly any record repeats a forecast of its payload, so they are dealt out as they are.
    typed = in_small_tasks(keyed(typed_feed(spark, tables_dir)), row_count_bound(spark, tables_dir, "forecast_records"), *FORECAST_KEY)
    last = last_row_per_key(typed, [*FORECAST_KEY, "payload_id", "fetched_at"], ["pos"], values)
    arrival = Window.partitionBy(*FORECAST_KEY).orderBy("fetched_at", "payload_id")
    state = F.struct(*values)
    changed = F.lag(F.lit(True)).over(arrival).isNull() | ~state.eqNullSafe(F.lag(state).over(arrival))
    numbered = last.withColumn("changed", changed).withColumn(
        "version_no", F.sum(F.col("changed").cast("long")).over(arrival))
    versions = numbered.groupBy(*FORECAST_KEY, "version_no").agg(
        F.min("fetched_at").alias("valid_from"), *[F.first(v).alias(v) for v in values], F.count("*").alias("n_payloads"))
    following = F.lead("valid_from").over(Window.partitionBy(*FORECAST_KEY).orderBy("version_no"))
    return versions.select(*FORECAST_KEY, "version_no", "valid_from", following.alias("valid_to"), *values, "n_payloads")


KNOWN_VALUES = ["payload_id", "nhor", "temp", "probprec", "prec"]


def with_forecast_known_then(events: DataFrame, typed: DataFrame) -> DataFrame:
    """``events`` with the forecast that was known for their place and hour
    (``ides``, ``idmun``, ``hloc``) at their moment (``at``), so that no later
    revision leaks in: of the records that had landed by then, the last one by
    arrival.  Its values are null for an event without a forecast.

    Each record is valid until the next one lands, so an event meets one row at
    most, however many forecasts and events an hour has."""
    last = last_row_per_key(keyed(typed), [*FORECAST_KEY, "fetched_at"], ["payload_id", "pos"], KNOWN_VALUES)
    following = F.lead("fetched_at").over(Window.partitionBy(*FORECAST_KEY).orderBy("fetched_at"))
    known = last.select(*[F.col(c).alias(f"_{c}") for c in FORECAST_KEY], F.col("fetched_at").alias("_from"), following.alias("_to"), *KNOWN_VALUES)
    then = (F.col("at") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("at") < F.col("_to")))
    return events.join(known, [*(F.col(c) == F.col(f"_{c}") for c in FORECAST_KEY), then], "left").select(*events.columns, *KNOWN_VALUES)


def missing_forecast_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hours between a municipality's first and last that history lacks,
    one row per unbroken run of them."""
    hours = forecast_rows(spark, tables_dir).select(*PLACE_KEY, whole_hour(F.col("hloc")).alias("hour")).distinct()
    following = F.lead("hour").over(Window.partitionBy(*PLACE_KEY).orderBy("hour"))
    gaps = hours.withColumn("next", following).where(F.col("next") > F.col("hour") + _hour())
    n_hours = F.expr("timestampdiff(HOUR, hour, next)") - 1
    return gaps.select(*PLACE_KEY, (F.col("hour") + _hour()).alias("gap_start"), (F.col("next") - _hour()).alias("gap_end"), n_hours.alias("n_hours"))


def rain_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of wet hours per municipality in the newest forecasts."""
    newest = newest_per_forecast(typed_feed(spark, tables_dir), ["prec", "probprec"])
    wet = newest.where((F.col("prec") > 0) & (F.col("hloc") == whole_hour(F.col("hloc"))))
    time = Window.partitionBy(*PLACE_KEY).orderBy("hloc")
    begins = ~F.lag("hloc").over(time).eqNullSafe(F.col("hloc") - _hour())
    spells = wet.withColumn("begins", begins).withColumn("spell", F.sum(F.col("begins").cast("long")).over(time))
    return spells.groupBy(*PLACE_KEY, "spell").agg(
        F.min("hloc").alias("start_hloc"), F.max("hloc").alias("end_hloc"), F.count("*").alias("n_hours"),
        F.sum("prec").alias("total_prec"), F.max("prec").alias("max_prec"), F.max("probprec").alias("max_probprec"),
    ).drop("spell")


def clean_names(names: pd.Series) -> pd.Series:
    """Composed Unicode without white space at the ends; empty names are null."""
    return pd.Series([unicodedata.normalize("NFC", n).strip(WHITE_SPACE) or None if n is not None else None for n in names], dtype=object)


def _settled(typed: DataFrame, column: str) -> DataFrame:
    """Per municipality, the most frequent clean name and how many there are.
    Names are counted before they are cleaned, so few are."""
    counts = typed.groupBy(*PLACE_KEY, column).agg(F.count("*").alias("n")).withColumn(column, F.pandas_udf(clean_names, "string")(column))
    counts = counts.where(F.col(column).isNotNull()).groupBy(*PLACE_KEY, column).agg(F.sum("n").alias("n"))
    return counts.groupBy(*PLACE_KEY).agg(F.min(F.struct(-F.col("n"), column)).getField(column).alias(column), F.count("*").alias(f"n_{column}"))


def municipality_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per state and municipality code, with a settled name, the last
    known position and the current municipal value."""
    typed = typed_feed(spark, tables_dir).where("ides is not null and idmun is not null")
    places = typed.groupBy(*PLACE_KEY).agg(*[last_non_null(c, ARRIVAL) for c in ("lat", "lon")], F.count("*").alias("n_records"))
    values = current_values(read_table(spark, tables_dir, "municipal_values")).where("cve_ent is not null and cve_mun is not null").select(
        F.col("cve_ent").alias("ides"), F.col("cve_mun").alias("idmun"), "value")
    found = places.join(_settled(typed, "nmun"), PLACE_KEY, "left").join(_settled(typed, "nes"), PLACE_KEY, "left").join(values, PLACE_KEY, "full")
    zero = F.lit(0).cast("long")
    return found.select(
        *PLACE_KEY, F.col("nmun").alias("name"), F.coalesce("n_nmun", zero).alias("n_names"), F.col("nes").alias("state_name"),
        "lat", "lon", F.coalesce("n_records", zero).alias("n_records"), "value")


# Reference SQL (DuckDB) over the stored tables as views.
FORECAST_VERSIONS_SQL = TYPED_FEED_SQL + """
, lasts AS (
  SELECT ides, idmun, hloc, payload_id, fetched_at, arg_max(struct_pack(temp, probprec, prec), pos) AS v
  FROM keyed GROUP BY ALL
), marked AS (
  SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS changed
  FROM lasts WINDOW w AS (PARTITION BY ides, idmun, hloc ORDER BY fetched_at, payload_id)
), numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY ides, idmun, hloc ORDER BY fetched_at, payload_id) AS version_no FROM marked
), versions AS (
  SELECT ides, idmun, hloc, version_no, min(fetched_at) AS valid_from, any_value(v) AS v, count(*) AS n_payloads
  FROM numbered GROUP BY ides, idmun, hloc, version_no
)
SELECT ides, idmun, hloc, version_no::BIGINT AS version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY ides, idmun, hloc ORDER BY version_no) AS valid_to,
       v.temp AS temp, v.probprec AS probprec, v.prec AS prec, n_payloads
FROM versions
"""

MISSING_HOURS_SQL = FORECAST_ROWS_SQL + """
, present AS (SELECT DISTINCT ides, idmun, date_trunc('hour', hloc) AS h FROM frows),
expected AS (
  SELECT ides, idmun, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM present GROUP BY ides, idmun
), missing AS (
  SELECT *, h - row_number() OVER (PARTITION BY ides, idmun ORDER BY h) * INTERVAL 1 HOUR AS island
  FROM expected ANTI JOIN present USING (ides, idmun, h)
)
SELECT ides, idmun, min(h) AS gap_start, max(h) AS gap_end, count(*) AS n_hours FROM missing GROUP BY ides, idmun, island
"""

RAIN_SPELLS_SQL = TYPED_FEED_SQL + """
, wet AS (
  SELECT *, hloc - row_number() OVER (PARTITION BY ides, idmun ORDER BY hloc) * INTERVAL 1 HOUR AS island
  FROM newest WHERE prec > 0 AND hloc = date_trunc('hour', hloc)
)
SELECT ides, idmun, min(hloc) AS start_hloc, max(hloc) AS end_hloc, count(*) AS n_hours, sum(prec) AS total_prec,
       max(prec) AS max_prec, max(probprec) AS max_probprec
FROM wet GROUP BY ides, idmun, island
"""
