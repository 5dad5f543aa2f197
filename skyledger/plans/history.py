"""Forecast history: the intended load (keyed by state, municipality and
hour), the flagship two-hour summary, its rolling backfill, and compaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.clock import audit_stamp, wall_literal, whole_hour
from skyledger.functions.parsing import parse_local_hour
from skyledger.operators.latest import first_row_per_key
from skyledger.operators.merge import enrich, first_write_wins
from skyledger.operators.municipal import current_values
from skyledger.operators import aggregates as agg
from skyledger.plans.forecasts import ARRIVAL, DEFAULT_AS_OF, keyed
from skyledger.operators.feed import constraint_violations, require_no_violations
from skyledger.plans.inputs import accepted, typed_feed, TYPED_FEED_SQL
from skyledger.schemas import FORECAST_KEY, HISTORY_SCHEMA, PLACE_KEY, TEXT_FIELDS
from skyledger.session import scratch_dir
from skyledger.sources.sinks import append_partitioned, overwrite_partitions, read_parquet_or_empty, write_new_table, written
from skyledger.sources.tables import read_table, row_count_bound, table_path

# Span of the flagship's trailing window: as_of - 2 hours .. as_of, both ends included.
TRAILING_SPAN = dt.timedelta(hours=2)

MEASURES = {"avg_temp": "temp", "avg_probprec": "probprec", "avg_prec": "prec"}

# Columns of rows appended to history by the intended load.
LOADED_COLUMNS = [
    "ides", "idmun", "hloc", "payload_id", "nmun", "nes", "desciel", "dh", "dirvienc", "dirvieng", "dpt",
    "dsem", "hr", "lat", "lon", "nhor", "prec", "probprec", "raf", "temp", "velvien", "insertd_at",
]

# Schema of the history rows this library appends: the history table plus the source payload.
APPENDED_SCHEMA = T.StructType(list(HISTORY_SCHEMA.fields) + [T.StructField("payload_id", T.LongType())])


def stored_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None,
                   hours: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Forecast history as given, plus what earlier loads appended to
    ``history_dir``; with ``hours`` only rows of hours in that range (and
    only those dates' partitions of the appended table) are read."""
    given = read_table(spark, tables_dir, "forecast_history")
    if hours is not None:
        given = history_within(given, *hours)
    if not history_dir:
        return given
    appended = appended_history(spark, history_dir)
    if hours is not None:
        appended = history_within(appended, *hours)
    return given.unionByName(appended.select(*given.columns))


_PAYLOAD = T.StructType([T.StructField("payload_id", T.LongType())])


def withdrawn_payloads(spark: SparkSession, history_dir: str) -> DataFrame:
    """The payloads taken back out of the history in ``history_dir``."""
    return read_parquet_or_empty(spark, f"{history_dir}_withdrawn", _PAYLOAD)


def withdraw(payload_ids: DataFrame, history_dir: str) -> None:
    """Note that these payloads don't count in the history in ``history_dir``:
    their rows there are no longer read, and no later load adds them."""
    payload_ids.select("payload_id").distinct().write.mode("append").parquet(f"{history_dir}_withdrawn")


def appended_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """What loads have appended to ``history_dir``, without withdrawn payloads."""
    schema = T.StructType([*APPENDED_SCHEMA.fields, T.StructField("hloc_date", T.DateType())])
    return read_parquet_or_empty(spark, history_dir, schema).join(withdrawn_payloads(spark, history_dir), "payload_id", "left_anti")


def intended_additions(typed: DataFrame, stored: DataFrame, run_ts=None, value_cols: list[str] | None = None) -> DataFrame:
    """Records whose (state, municipality, hour) history lacks; per key the
    first by arrival (fetch time, payload, position).  Names, revisions and
    later payloads never change a stored key, so a replay adds nothing.

    ``value_cols`` limits the columns carried (the winning row is chosen by
    arrival alone, so this changes no value); by default all history columns
    plus the payload are returned with the load stamp."""
    if value_cols is not None:
        return first_write_wins(keyed(typed), stored, FORECAST_KEY, ARRIVAL, value_cols)
    value_cols = [c for c in LOADED_COLUMNS if c not in FORECAST_KEY and c != "insertd_at"]
    adds = first_write_wins(keyed(typed), stored, FORECAST_KEY, ARRIVAL, value_cols)
    return adds.select(*[c for c in LOADED_COLUMNS if c != "insertd_at"], audit_stamp(run_ts).alias("insertd_at"))


def history_load_intended(spark: SparkSession, tables_dir: str, history_dir: str | None = None,
                          run_ts: dt.datetime | None = None, strict: bool = False) -> DataFrame:
    """Load accepted feed records into history keyed by place and hour.

    The new rows are appended to ``history_dir`` (a new scratch folder by
    default), partitioned by the date of ``hloc``, and returned as stored.  A
    ``strict`` load stops before it writes anything when an accepted record
    breaks a rule of the target table."""
    history_dir = history_dir or scratch_dir(spark, "history")
    stamp = F.lit(run_ts or dt.datetime.now(dt.timezone.utc))
    if strict:
        require_no_violations(constraint_violations(accepted(spark, tables_dir)), [*FORECAST_KEY, *TEXT_FIELDS])
    typed = typed_feed(spark, tables_dir).join(withdrawn_payloads(spark, history_dir), "payload_id", "left_anti")
    span = hour_range(read_table(spark, tables_dir, "forecast_records"))
    stored = stored_history(spark, tables_dir, history_dir, hours=span)
    adds = intended_additions(typed, stored, stamp)
    append_partitioned(adds.withColumn("hloc_date", F.to_date("hloc")), history_dir, ["hloc_date"])
    loaded = appended_history(spark, history_dir)
    if span is not None:
        loaded = history_within(loaded, *span)
    wall = spark.range(1).select(audit_stamp(stamp).alias("s")).first()["s"]
    return loaded.filter(F.col("insertd_at") == F.lit(wall)).select(*LOADED_COLUMNS)


#: The payloads withdrawn by default landed from the first of these days up to the second.
WITHDRAWN_DAYS = dt.datetime(2024, 5, 8, tzinfo=dt.timezone.utc), dt.datetime(2024, 5, 15, tzinfo=dt.timezone.utc)


def payload_withdrawal(spark: SparkSession, tables_dir: str, out_dir: str | None = None, payload_ids: DataFrame | None = None) -> DataFrame:
    """Take payloads that proved wrong (``payload_ids``, by default those of one
    week) back out of history.  Returns each key that they had won, with the
    record of the next payload that carried it, if there is one.

    ``out_dir/history`` (``out_dir`` is a new scratch folder by default) has the
    history with them; the corrected one is written to ``out_dir/corrected``,
    into which no later load brings them back."""
    out_dir = out_dir or scratch_dir(spark, "payload_withdrawal")
    if payload_ids is None:
        first, last = (F.lit(t) for t in WITHDRAWN_DAYS)
        payload_ids = read_table(spark, tables_dir, "payloads").where((F.col("fetched_at") >= first) & (F.col("fetched_at") < last))
    gone = written(payload_ids.select("payload_id").distinct(), "withdrawn_payloads")
    history_load_intended(spark, tables_dir, f"{out_dir}/history")
    before = appended_history(spark, f"{out_dir}/history")
    lost = before.join(gone, "payload_id", "left_semi").select(*FORECAST_KEY, F.col("payload_id").alias("withdrawn_payload_id"))

    # The rest stays as it is, so only the freed keys can get new rows.
    corrected = f"{out_dir}/corrected"
    if withdrawn_payloads(spark, corrected).join(gone, "payload_id").isEmpty():
        before.join(gone, "payload_id", "left_anti").write.mode("append").partitionBy("hloc_date").parquet(corrected)
        withdraw(gone, corrected)
    history_load_intended(spark, tables_dir, corrected)
    values = ["payload_id", "nmun", "temp", "probprec", "prec"]
    own = appended_history(spark, corrected).select(*FORECAST_KEY, *values)
    return lost.join(own, FORECAST_KEY, "left").select(
        *FORECAST_KEY, F.when(F.col("payload_id").isNull(), "removed").otherwise("replaced").alias("action"), "withdrawn_payload_id", *values)


def forecast_rows(spark: SparkSession, tables_dir: str, history_dir: str | None = None,
                  window: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Keyed forecast rows: history plus what the intended load adds (or,
    with ``history_dir``, what it has appended).  ``window`` limits both to
    hours in [lo, hi]; the key holds the hour, so this changes no result,
    and on stored history the filter reaches the scan."""
    cols = [*FORECAST_KEY, "temp", "probprec", "prec"]
    rows = keyed(stored_history(spark, tables_dir, history_dir, hours=window)).select(*cols)
    if history_dir:
        return rows
    typed = typed_feed(spark, tables_dir)
    given = read_table(spark, tables_dir, "forecast_history")
    if window is not None:
        typed, given = history_within(typed, *window), history_within(given, *window)
    adds = intended_additions(typed, given, value_cols=["temp", "probprec", "prec"])
    return rows.unionByName(adds.select(*cols))


def hour_range(records: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    """The smallest and largest forecast hour of the landed records, from
    their ``hloc`` text alone (one narrow scan and aggregate), so that only
    that span of stored history is read: a left anti join gets no dynamic
    partition pruning from Spark.  Rejected payloads can only widen the
    span, which keeps it a safe bound."""
    hour = parse_local_hour(F.col("hloc"))
    lo, hi = records.agg(F.min(hour), F.max(hour)).first()
    return None if lo is None else (lo, hi)


def history_within(history: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Stored history limited to hours in [lo, hi]; on a table partitioned
    by ``hloc_date`` only those dates' partitions are read."""
    cond = F.col("hloc").between(wall_literal(lo), wall_literal(hi))
    if "hloc_date" in history.columns:
        cond = cond & F.col("hloc_date").between(F.lit(lo.date()), F.lit(hi.date()))
    return history.filter(cond)


def _municipal_winners(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    values = read_table(spark, tables_dir, "municipal_values")
    return current_values(values), row_count_bound(spark, tables_dir, "municipal_values")


def recent_weather_by_municipality(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                   out_dir: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Mean temperature, precipitation probability and precipitation per
    place over the two hours up to ``as_of``, with the place's current
    municipal value.  Places without a municipal row are dropped.

    New feed rows are first appended to ``out_dir/history`` (``out_dir`` is a
    new scratch folder by default).  The result replaces the ``as_of`` run hour
    in ``out_dir/recent_weather`` and is returned as stored."""
    out_dir = out_dir or scratch_dir(spark, "recent_weather")
    history_load_intended(spark, tables_dir, f"{out_dir}/history", run_ts)
    out = recent_weather_rows(spark, tables_dir, as_of, f"{out_dir}/history")
    label = as_of.strftime("%Y-%m-%dT%H")
    overwrite_partitions(out.withColumn("run_hour", F.lit(label)), f"{out_dir}/recent_weather", ["run_hour"])
    stored = T.StructType([*out.schema.fields, T.StructField("run_hour", T.StringType())])
    return spark.read.schema(stored).parquet(f"{out_dir}/recent_weather").filter(F.col("run_hour") == label).drop("run_hour")


def recent_weather_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        history_dir: str | None = None) -> DataFrame:
    """The rows of the flagship for one hour."""
    rows = forecast_rows(spark, tables_dir, history_dir, window=(as_of - TRAILING_SPAN, as_of))
    avg = agg.trailing_avg(rows, PLACE_KEY, "hloc", MEASURES, as_of, TRAILING_SPAN)
    winners, bound = _municipal_winners(spark, tables_dir)
    return enrich(avg, winners, PLACE_KEY, ["cve_ent", "cve_mun"], bound).select(
        F.col("ides").alias("cve_ent"), F.col("idmun").alias("cve_mun"),
        "avg_temp", "avg_probprec", "avg_prec", "n_rows", "value",
    )


def write_recent_weather(spark: SparkSession, tables_dir: str, run_hours: list[dt.datetime], out_dir: str) -> None:
    """The flagship for several run hours in one pass, from the history in
    ``out_dir/history``; each replaces its partition of
    ``out_dir/recent_weather``."""
    rows = forecast_rows(spark, tables_dir, f"{out_dir}/history", window=(min(run_hours) - TRAILING_SPAN, max(run_hours)))
    as_of = spark.createDataFrame([(h,) for h in run_hours], "as_of timestamp_ntz")
    # The hours from a row's own on, up to the span later, whose trailing window holds it.
    start = whole_hour(F.col("hloc"))
    steps = F.explode(F.array(*[start + F.expr(f"INTERVAL {i} HOUR") for i in range(int(TRAILING_SPAN.total_seconds()) // 3600 + 1)]))
    held = rows.withColumn("as_of", steps).filter(F.col("hloc").between(F.col("as_of") - F.lit(TRAILING_SPAN), F.col("as_of")))
    avg = agg.grouped_avg(held.join(F.broadcast(as_of), "as_of"), ["as_of", *PLACE_KEY], MEASURES, "n_rows")
    winners, bound = _municipal_winners(spark, tables_dir)
    out = enrich(avg, winners, PLACE_KEY, ["cve_ent", "cve_mun"], bound).select(
        F.col("ides").alias("cve_ent"), F.col("idmun").alias("cve_mun"), "avg_temp", "avg_probprec", "avg_prec", "n_rows", "value",
        F.date_format("as_of", "yyyy-MM-dd'T'HH").alias("run_hour"),
    )
    overwrite_partitions(out, f"{out_dir}/recent_weather", ["run_hour"])


def rolling_two_hour_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship's trailing averages at every hour of every place, in one pass."""
    return agg.rolling_avg(forecast_rows(spark, tables_dir), PLACE_KEY, "hloc", MEASURES, TRAILING_SPAN)


def recent_weather_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flagship for every past hour at once: rolling averages per place
    and hour joined to the place's current municipal value.  It is written to
    ``out_dir`` (a new scratch folder by default), partitioned by the date of
    the hour, and returned as stored."""
    out = backfill_rows(spark, tables_dir)
    out_dir = out_dir or scratch_dir(spark, "recent_weather_backfill")
    overwrite_partitions(out.withColumn("hloc_date", F.to_date("hloc")), out_dir, ["hloc_date"])
    return spark.read.schema(out.schema).parquet(out_dir).select(*out.columns)


def backfill_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the flagship for every hour."""
    rolling = rolling_two_hour_avg(spark, tables_dir)
    winners, bound = _municipal_winners(spark, tables_dir)
    return enrich(rolling, winners, PLACE_KEY, ["cve_ent", "cve_mun"], bound).select(
        F.col("ides").alias("cve_ent"), F.col("idmun").alias("cve_mun"), "hloc",
        "avg_temp", "avg_probprec", "avg_prec", "n_rows", "value",
    )


# Column order of the compacted history.
COMPACTED_COLUMNS = [
    "ides", "idmun", "hloc", "insertd_at", "nhor", "nmun", "temp", "probprec", "prec", "desciel", "dh",
    "dirvienc", "dirvieng", "dpt", "dsem", "hr", "lat", "lon", "nes", "raf", "velvien",
]


def compact(history: DataFrame) -> DataFrame:
    """One row per (state, municipality, hour): the first loaded (earliest
    ``insertd_at``, then smallest ``nhor``, a missing ``nhor`` last).  Rows
    with a NULL key part are kept unchanged and unmerged."""
    key_ok = F.col("ides").isNotNull() & F.col("idmun").isNotNull() & F.col("hloc").isNotNull()
    rest = [c for c in COMPACTED_COLUMNS if c not in FORECAST_KEY]
    order = [F.col("insertd_at"), F.coalesce(F.col("nhor"), F.lit(2**31 - 1))]
    merged = first_row_per_key(history.filter(key_ok), FORECAST_KEY, order, rest)
    return merged.select(*COMPACTED_COLUMNS).unionByName(history.filter(~key_ok).select(*COMPACTED_COLUMNS))


def history_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compacted history, written to the new location ``out_dir`` (a scratch
    folder by default), never over the table being read."""
    out = compact(read_table(spark, tables_dir, "forecast_history"))
    out_dir = out_dir or scratch_dir(spark, "history_compaction")
    write_new_table(out, out_dir, [table_path(tables_dir, "forecast_history")])
    return spark.read.schema(out.schema).parquet(out_dir)

# Reference SQL (DuckDB) over the stored tables as views.  Forecast rows are
# the keyed history plus the records the intended load would add.
FORECAST_ROWS_SQL = TYPED_FEED_SQL + """
, additions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT k.*, row_number() OVER (PARTITION BY ides, idmun, hloc ORDER BY fetched_at, payload_id, pos) AS rn
    FROM keyed k ANTI JOIN forecast_history h USING (ides, idmun, hloc))
  WHERE rn = 1
), frows AS (
  SELECT ides, idmun, hloc, temp, probprec, prec FROM forecast_history
  WHERE ides IS NOT NULL AND idmun IS NOT NULL AND hloc IS NOT NULL
  UNION ALL
  SELECT ides, idmun, hloc, temp, probprec, prec FROM additions
), winners AS (
  SELECT cve_ent, cve_mun, arg_max_null(value_mun, [file_no, line_no]) AS value_mun,
         arg_max(file_no, [file_no, line_no]) AS version
  FROM municipal_values GROUP BY cve_ent, cve_mun
)
"""

HISTORY_ADDITIONS_SQL = FORECAST_ROWS_SQL + """
SELECT ides, idmun, hloc, payload_id, nmun, nes, desciel, dh, dirvienc, dirvieng, dpt, dsem, hr, lat, lon,
       nhor, prec, probprec, raf, temp, velvien FROM additions
"""

RECENT_WEATHER_SQL = FORECAST_ROWS_SQL + """
SELECT r.ides AS cve_ent, r.idmun AS cve_mun, avg(temp) AS avg_temp, avg(probprec) AS avg_probprec,
       avg(prec) AS avg_prec, count(*) AS n_rows, any_value(w.value_mun)::DOUBLE AS value
FROM frows r JOIN winners w ON w.cve_ent = r.ides AND w.cve_mun = r.idmun
WHERE r.hloc BETWEEN TIMESTAMP '2024-05-15 10:00:00' AND TIMESTAMP '2024-05-15 12:00:00'
GROUP BY r.ides, r.idmun
"""

ROLLING_SQL = FORECAST_ROWS_SQL + """
, rolled AS (
  SELECT ides, idmun, hloc,
         avg(temp) OVER w AS avg_temp, avg(probprec) OVER w AS avg_probprec, avg(prec) OVER w AS avg_prec,
         count(*) OVER w AS n_rows
  FROM frows
  WINDOW w AS (PARTITION BY ides, idmun ORDER BY hloc RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND CURRENT ROW)
)
SELECT DISTINCT * FROM rolled
"""

BACKFILL_SQL = ROLLING_SQL.replace("SELECT DISTINCT * FROM rolled", """
SELECT DISTINCT r.ides AS cve_ent, r.idmun AS cve_mun, r.hloc, r.avg_temp, r.avg_probprec, r.avg_prec, r.n_rows,
       w.value_mun::DOUBLE AS value
FROM rolled r JOIN winners w ON w.cve_ent = r.ides AND w.cve_mun = r.idmun
""")

COMPACTION_SQL = """
SELECT ides, idmun, hloc, insertd_at, nhor, nmun, temp, probprec, prec, desciel, dh, dirvienc, dirvieng, dpt,
       dsem, hr, lat, lon, nes, raf, velvien
FROM (
  SELECT *, row_number() OVER (PARTITION BY ides, idmun, hloc ORDER BY insertd_at, coalesce(nhor, 2147483647)) AS rn
  FROM forecast_history WHERE ides IS NOT NULL AND idmun IS NOT NULL AND hloc IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT ides, idmun, hloc, insertd_at, nhor, nmun, temp, probprec, prec, desciel, dh, dirvienc, dirvieng, dpt,
       dsem, hr, lat, lon, nes, raf, velvien
FROM forecast_history WHERE ides IS NULL OR idmun IS NULL OR hloc IS NULL
"""

# The history loaded from the payloads that stay, beside the one with all.
PAYLOAD_WITHDRAWAL_SQL = FORECAST_ROWS_SQL + """
, withdrawn AS (
  SELECT payload_id FROM payloads
  WHERE fetched_at >= TIMESTAMPTZ '2024-05-08 00:00:00+00' AND fetched_at < TIMESTAMPTZ '2024-05-15 00:00:00+00'
), others AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT k.*, row_number() OVER (PARTITION BY ides, idmun, hloc ORDER BY fetched_at, payload_id, pos) AS rn
    FROM keyed k ANTI JOIN withdrawn w USING (payload_id))
  WHERE rn = 1
)
SELECT a.ides, a.idmun, a.hloc, CASE WHEN o.payload_id IS NULL THEN 'removed' ELSE 'replaced' END AS action,
       a.payload_id AS withdrawn_payload_id, o.payload_id, o.nmun, o.temp, o.probprec, o.prec
FROM additions a JOIN withdrawn w ON w.payload_id = a.payload_id
LEFT JOIN others o ON o.ides = a.ides AND o.idmun = a.idmun AND o.hloc = a.hloc
"""
