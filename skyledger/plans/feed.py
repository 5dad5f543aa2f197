"""Feed intake jobs: gate payloads, type records, check them against the
target tables, set aside what cannot load, and monitor the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import feed as ops
from skyledger.operators.common import checked_broadcast
from skyledger.plans.inputs import accepted, double_sql, feed_tables, hour_sql, int_sql, typed_feed, TYPED_FEED_SQL
from skyledger.schemas import DOUBLE_FIELDS as _DOUBLES, INT_FIELDS as _INTS, TEXT_FIELDS as _TEXTS
from skyledger.session import scratch_dir, small_scan_tasks
from skyledger.sources.sinks import overwrite_partitions
from skyledger.sources.tables import row_count_bound

def payload_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every landed payload; only ``ok`` payloads are loaded by
    any later step."""
    payloads, records = feed_tables(spark, tables_dir)
    return ops.payload_gate(payloads, records).drop("fetched_at")


def parse_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of accepted payloads, parsed once with one set of rules."""
    return typed_feed(spark, tables_dir)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted record that breaks a rule of the target tables."""
    return ops.constraint_violations(accepted(spark, tables_dir))


def quarantine_feed_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records of status-200 payloads that cannot be loaded, with the reason.

    The job writes one table to ``out_dir`` (a new scratch folder by default),
    partitioned by ``disposition``: ``loaded`` holds the typed loadable records
    and ``quarantine`` the rows set aside, so together they cover every record
    exactly once."""
    payloads, records = feed_tables(spark, tables_dir)
    g = ops.payload_gate(payloads, records)
    q = ops.quarantine(records, g, row_count_bound(spark, tables_dir, "payloads"))
    loadable = typed_feed(spark, tables_dir).filter(
        F.col("ides").isNotNull() & F.col("idmun").isNotNull() & F.col("hloc").isNotNull()
    )
    both = loadable.withColumn("disposition", F.lit("loaded")).unionByName(
        q.withColumn("disposition", F.lit("quarantine")), allowMissingColumns=True)
    out_dir = out_dir or scratch_dir(spark, "quarantine")
    # A partitioned write sorts the records that a task has read.
    with small_scan_tasks(spark, row_count_bound(spark, tables_dir, "forecast_records")):
        overwrite_partitions(both, out_dir, ["disposition"])
    return spark.read.schema(both.schema).parquet(out_dir).filter(F.col("disposition") == "quarantine").select(*q.columns)


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted payload: records, gaps, municipalities, hour range and repeats."""
    return ops.quality_report(accepted(spark, tables_dir))


def payload_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each accepted payload landed after the first hour it forecasts."""
    return ops.payload_lateness(typed_feed(spark, tables_dir))

def payload_resends(spark: SparkSession, tables_dir: str, min_jaccard: float = 0.9) -> DataFrame:
    """Payloads of status 200 that re-send an earlier payload's content: at
    least ``min_jaccard`` of their distinct records (by raw text) are shared
    with it.  Re-sent deliveries carry the feed's usual noise, so exact
    copies are rare; each payload is paired with one earlier payload and the
    similarity is exact for that pair."""
    payloads, records = feed_tables(spark, tables_dir)
    ok_status = payloads.filter(F.col("status") == 200)
    ids = checked_broadcast(ok_status.select("payload_id"), row_count_bound(spark, tables_dir, "payloads"))
    return ops.resends(records.join(ids, "payload_id", "left_semi"), ok_status, min_jaccard)


# Reference SQL (DuckDB) for the queries above, over the stored tables as views.

PAYLOAD_GATE_SQL = TYPED_FEED_SQL + """
SELECT payload_id, file, status, verdict, n_records, n_corrupt FROM gate
"""

PARSE_FEED_RECORDS_SQL = TYPED_FEED_SQL + "SELECT * FROM typed"


def _violation_sql() -> str:
    parts = []
    for f in ["ides", "idmun", "hloc"]:
        parts.append(f"SELECT payload_id, pos, '{f}' AS column_name, 'missing' AS reason FROM accepted WHERE {f} IS NULL")
    for f in _INTS + _DOUBLES + ["hloc"]:
        typed = int_sql(f) if f in _INTS else (hour_sql(f) if f == "hloc" else double_sql(f))
        parts.append(f"SELECT payload_id, pos, '{f}', 'unreadable' FROM accepted WHERE {f} IS NOT NULL AND ({typed}) IS NULL")
    for f in _TEXTS:
        parts.append(f"SELECT payload_id, pos, '{f}', 'too_long' FROM accepted WHERE length({f}) > 255")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = TYPED_FEED_SQL + _violation_sql()

QUARANTINE_SQL = TYPED_FEED_SQL + f"""
, judged AS (
  SELECT r.payload_id, r.pos, r.corrupt_record,
         CASE WHEN r.corrupt_record IS NOT NULL THEN 'corrupt'
              WHEN g.verdict <> 'ok' THEN 'rejected_payload'
              WHEN ({int_sql('r.ides')}) IS NULL OR ({int_sql('r.idmun')}) IS NULL OR ({hour_sql('r.hloc')}) IS NULL
              THEN 'no_key' END AS reason
  FROM forecast_records r JOIN gate g USING (payload_id) WHERE g.status = 200
)
SELECT payload_id, pos, reason, CASE WHEN reason = 'corrupt' THEN corrupt_record END AS raw
FROM judged WHERE reason IS NOT NULL
"""

FEED_QUALITY_SQL = TYPED_FEED_SQL + """
, q AS (
  SELECT payload_id, fetched_at, count(*) AS n_records,
         count(*) FILTER (WHERE temp IS NULL) AS n_null_temp,
         count(*) FILTER (WHERE hloc IS NULL) AS n_bad_hloc,
         count(DISTINCT CASE WHEN ides IS NOT NULL AND idmun IS NOT NULL THEN ides::VARCHAR || ':' || idmun::VARCHAR END)
           AS n_municipalities,
         min(hloc) AS min_hloc, max(hloc) AS max_hloc
  FROM typed GROUP BY payload_id, fetched_at
), d AS (
  SELECT payload_id, count(*) AS n_distinct FROM (
    SELECT DISTINCT payload_id, desciel, dh, dirvienc, dirvieng, dpt, dsem, hloc, hr, ides, idmun, lat, lon,
                    nes, nhor, nmun, prec, probprec, raf, temp, velvien FROM accepted)
  GROUP BY payload_id
)
SELECT q.*, (q.n_records - d.n_distinct)::BIGINT AS n_repeats FROM q JOIN d USING (payload_id)
"""

PAYLOAD_LATENESS_SQL = TYPED_FEED_SQL + """
, f AS (
  SELECT payload_id, fetched_at, min(hloc - to_hours(dh)) AS first_wall
  FROM typed WHERE hloc IS NOT NULL AND dh IS NOT NULL GROUP BY payload_id, fetched_at
)
SELECT payload_id, fetched_at, timezone('UTC', first_wall) AS first_hour_utc,
       floor((epoch_us(fetched_at) - epoch_us(first_wall)) / 60000000.0)::BIGINT AS lateness_minutes
FROM f
"""
