"""Inputs shared by the jobs: the gated, typed feed and the forecast rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.feed import accepted_records, payload_gate, type_records
from skyledger.sources.tables import read_table, row_count_bound

def feed_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The payload manifest and the records, both with declared schemas
    (records as text, never inferred)."""
    return read_table(spark, tables_dir, "payloads"), read_table(spark, tables_dir, "forecast_records")


def gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads, records = feed_tables(spark, tables_dir)
    return payload_gate(payloads, records)


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of payloads judged ``ok``, with their ``fetched_at``."""
    payloads, records = feed_tables(spark, tables_dir)
    bound = row_count_bound(spark, tables_dir, "payloads")
    return accepted_records(records, payload_gate(payloads, records), bound)


def typed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of accepted payloads."""
    return type_records(accepted(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the gated, typed feed, as common table
# expressions ``gate``, ``accepted`` and ``typed``.  The queries' reference
# SQL starts with it; tests run both and compare.
_PAD = "' \t\n\r\f\u000b'"


def num_sql(c: str) -> str:
    return f"TRY_CAST(trim({c}, {_PAD}) AS DECIMAL(38,12))"


def int_sql(c: str) -> str:
    return f"TRY_CAST(round({num_sql(c)}, 0) AS INTEGER)"


def double_sql(c: str) -> str:
    return f"CASE WHEN {num_sql(c)} IS NOT NULL THEN TRY_CAST(trim({c}, {_PAD}) AS DOUBLE) END"


def hour_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{8}}T\\d{{2}}') THEN try_strptime({c}, '%Y%m%dT%H') "
        f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime(replace({c}, 'T', ' '), '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END"
    )


TYPED_FEED_SQL = f"""
WITH counts AS (
  SELECT payload_id,
         count(*) FILTER (WHERE corrupt_record IS NULL) AS n_records,
         count(corrupt_record) AS n_corrupt
  FROM forecast_records GROUP BY payload_id
), gate AS (
  SELECT p.payload_id, p.file, p.status, p.fetched_at,
         coalesce(c.n_records, 0)::BIGINT AS n_records, coalesce(c.n_corrupt, 0)::BIGINT AS n_corrupt,
         CASE WHEN p.status <> 200 THEN 'http_error'
              WHEN coalesce(c.n_records, 0) + coalesce(c.n_corrupt, 0) = 0 THEN 'no_rows'
              WHEN coalesce(c.n_corrupt, 0) > 0 THEN 'corrupt' ELSE 'ok' END AS verdict
  FROM payloads p LEFT JOIN counts c USING (payload_id)
), accepted AS (
  SELECT r.*, g.fetched_at FROM forecast_records r JOIN gate g USING (payload_id) WHERE g.verdict = 'ok'
), typed AS (
  SELECT payload_id, pos, fetched_at,
         {int_sql('ides')} AS ides, {int_sql('idmun')} AS idmun, nmun, nes, {hour_sql('hloc')} AS hloc,
         {int_sql('nhor')} AS nhor, {int_sql('dh')} AS dh,
         {double_sql('temp')} AS temp, {double_sql('probprec')} AS probprec, {double_sql('prec')} AS prec,
         {double_sql('hr')} AS hr, {double_sql('dpt')} AS dpt, {double_sql('raf')} AS raf,
         {double_sql('velvien')} AS velvien, {double_sql('dirvieng')} AS dirvieng, dirvienc, desciel, dsem,
         {double_sql('lat')} AS lat, {double_sql('lon')} AS lon
  FROM accepted
), keyed AS (
  SELECT * FROM typed WHERE ides IS NOT NULL AND idmun IS NOT NULL AND hloc IS NOT NULL
), newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ides, idmun, hloc
                                 ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS rn FROM keyed)
  WHERE rn = 1
)
"""
