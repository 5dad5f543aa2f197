"""Schemas of the stored tables and of the feed.

Feed records are always read as text with ``FEED_TEXT_SCHEMA`` and typed by
``skyledger.operators.feed.type_records``: a numeric JSON schema would turn
quoted numbers into NULL without a trace.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 fields of a feed record, in the order the history table declares them.
FEED_FIELDS = [
    "desciel", "dh", "dirvienc", "dirvieng", "dpt", "dsem", "hloc", "hr", "ides", "idmun",
    "lat", "lon", "nes", "nhor", "nmun", "prec", "probprec", "raf", "temp", "velvien",
]

# Typed feed fields by kind.
INT_FIELDS = ["dh", "ides", "idmun", "nhor"]
DOUBLE_FIELDS = ["dirvieng", "dpt", "hr", "lat", "lon", "prec", "probprec", "raf", "temp", "velvien"]
TEXT_FIELDS = ["desciel", "dirvienc", "dsem", "nes", "nmun"]
NUMERIC_FIELDS = INT_FIELDS + DOUBLE_FIELDS

# Longest text the history and summary tables accept (VARCHAR(255)), in code points.
MAX_TEXT_LENGTH = 255

# Key of a forecast: state, municipality within the state, local hour.
FORECAST_KEY = ["ides", "idmun", "hloc"]
PLACE_KEY = ["ides", "idmun"]


def _type_of(name: str) -> T.DataType:
    if name in INT_FIELDS:
        return T.IntegerType()
    if name in DOUBLE_FIELDS:
        return T.DoubleType()
    if name == "hloc":
        return T.TimestampNTZType()
    return T.StringType()


FEED_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])

# A landed payload's records as stored: payload, position in the JSON array, the
# 20 fields as text and the raw text of a record that could not be parsed.
RECORDS_SCHEMA = T.StructType(
    [T.StructField("payload_id", T.LongType()), T.StructField("pos", T.IntegerType())]
    + list(FEED_TEXT_SCHEMA.fields)
    + [T.StructField("corrupt_record", T.StringType())]
)

PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("n_bytes", T.LongType()),
])

TYPED_FEED_SCHEMA = T.StructType([T.StructField(f, _type_of(f)) for f in FEED_FIELDS])

HISTORY_SCHEMA = T.StructType(
    list(TYPED_FEED_SCHEMA.fields) + [T.StructField("insertd_at", T.TimestampNTZType())]
)

MUNICIPAL_VALUES_SCHEMA = T.StructType([
    T.StructField("cve_ent", T.IntegerType()),
    T.StructField("cve_mun", T.IntegerType()),
    T.StructField("value_mun", T.LongType()),
    T.StructField("file_no", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
])

# One municipal CSV file: header ``cve_ent,cve_mun,value_mun``.
MUNICIPAL_CSV_SCHEMA = T.StructType([
    T.StructField("cve_ent", T.IntegerType()),
    T.StructField("cve_mun", T.IntegerType()),
    T.StructField("value_mun", T.LongType()),
])

DAG_SCHEMA = T.StructType([
    T.StructField("dag_id", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("cron", T.StringType()),
])

RUN_EVENTS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("dag", DAG_SCHEMA),
    T.StructField("task", T.StringType()),
    T.StructField("operator", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("start_date", T.TimestampType()),
    T.StructField("end_date", T.TimestampType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("exception", T.StringType()),
    T.StructField("exception_details", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
])

TASK_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("dag", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("last_timestamp", T.TimestampNTZType()),
    T.StructField("state", T.StringType()),
    T.StructField("exception", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("operator", T.StringType()),
    T.StructField("cron", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "payloads": PAYLOADS_SCHEMA,
    "forecast_records": RECORDS_SCHEMA,
    "forecast_history": HISTORY_SCHEMA,
    "municipal_values": MUNICIPAL_VALUES_SCHEMA,
    "run_events": RUN_EVENTS_SCHEMA,
    "task_log": TASK_LOG_SCHEMA,
}
