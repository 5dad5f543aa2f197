"""Loads of newly landed files (feed payloads and municipal values) and of
payloads that are stored whole or not at all."""

from __future__ import annotations

from collections.abc import Iterator
import csv
import datetime as dt
from functools import partial
import gzip
import io
import json
import uuid
import zlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import audit_stamp, run_hour_label
from skyledger.functions.parsing import parse_local_hour
from skyledger.operators.feed import CORRUPT, HTTP_ERROR, NO_ROWS, OK, type_records
from skyledger.operators.merge import first_write_wins
from skyledger.plans.forecasts import ARRIVAL, keyed
from skyledger.plans.history import LOADED_COLUMNS, MEASURES, history_load_intended, hour_range, intended_additions, stored_history
from skyledger.plans.inputs import accepted, typed_feed
from skyledger.schemas import FEED_FIELDS, FORECAST_KEY, MAX_TEXT_LENGTH, TEXT_FIELDS
from skyledger.session import scratch_dir
from skyledger.sources.catalog import insert_by_columns, table_at
from skyledger.sources.sinks import append_partitioned, overwrite_partitions, written
from skyledger.sources.tables import read_table, table_path

_RECORDS = "array<struct<" + ", ".join(f"{f}: string" for f in FEED_FIELDS) + ">>"


def _as_text(value: object) -> str | None:
    """A field as text.  Half of a surrogate pair, which no text can hold, gives
    the replacement character."""
    text = value if value is None or isinstance(value, str) else json.dumps(value)
    return text if text is None or text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def unpack(body: bytes) -> tuple[str, list[dict]]:
    """The verdict on a file's bytes and its records, fields as text.  Numbers
    keep the text they were written with.  A file nested too deeply to be read
    is corrupt."""
    if not body.startswith(b"\x1f\x8b"):
        return NO_ROWS, []
    try:
        found = json.loads(gzip.decompress(body).decode(), parse_int=str, parse_float=str, parse_constant=_refuse)
        if not isinstance(found, list) or not all(isinstance(r, dict) for r in found):
            return CORRUPT, []
        return (OK if found else NO_ROWS), [{f: _as_text(r.get(f)) for f in FEED_FIELDS} for r in found]
    except (ValueError, OSError, EOFError, zlib.error, RecursionError):
        return CORRUPT, []


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


_UNPACKED = pa.schema([("file_id", pa.int64()), ("verdict", pa.string()), ("n_records", pa.int64()),
                       ("records", pa.list_(pa.struct([(f, pa.string()) for f in FEED_FIELDS])))])


def _unpack_files(batches: Iterator[pa.RecordBatch], with_records: bool) -> Iterator[pa.RecordBatch]:
    """Files one by one, so that no more than one is held unpacked."""
    for batch in batches:
        for file_id, body in zip(*batch.columns):
            verdict, records = unpack(body.as_py() or b"")
            yield pa.record_batch([[file_id.as_py()], [verdict], [len(records)], [records if with_records else None]], schema=_UNPACKED)


def _judged(spark: SparkSession, tables_dir: str, with_records: bool) -> DataFrame:
    """Landed files with the verdict on them, and what was read from them."""
    files = spark.read.parquet(table_path(tables_dir, "landed_files"))
    read = files.where("status = 200").select("file_id", "body").mapInArrow(
        partial(_unpack_files, with_records=with_records), f"file_id long, verdict string, n_records long, records {_RECORDS}")
    verdict, n = F.coalesce("verdict", F.lit(HTTP_ERROR)), F.coalesce("n_records", F.lit(0)).cast("long")
    return files.drop("body").join(read, "file_id", "left").select(
        "file_id", "file", "status", "fetched_at", verdict.alias("verdict"), n.alias("n_records"), "records")


def _records(judged: DataFrame) -> DataFrame:
    """The records of good files, fields as text, under the file's id."""
    records = judged.where(F.col("verdict") == OK).select("file_id", "fetched_at", F.posexplode("records").alias("pos", "r"))
    return records.select(F.col("file_id").alias("payload_id"), "pos", "fetched_at", "r.*")


def landed_file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for each landed file, from its own bytes."""
    return _judged(spark, tables_dir, with_records=False).select("file_id", "file", "status", "verdict", "n_records")


def landed_files_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the forecasts of landed files to the history that earlier payloads
    built in ``out_dir/history`` (``out_dir`` is a new scratch folder by
    default).  Returns all rows of history that came from landed files; a second
    load of the same files adds none.  Verdicts go to ``out_dir/file_verdicts``
    under the local hour of the run."""
    out_dir = out_dir or scratch_dir(spark, "landed_files")
    stamp = F.lit(dt.datetime.now(dt.timezone.utc))
    history_load_intended(spark, tables_dir, f"{out_dir}/history")
    judged = written(_judged(spark, tables_dir, with_records=True), "unpacked_files")
    overwrite_partitions(judged.drop("records").withColumn("run_hour", run_hour_label(stamp)), f"{out_dir}/file_verdicts", ["run_hour"])
    records = _records(judged)
    typed = keyed(type_records(records))
    stored = stored_history(spark, tables_dir, f"{out_dir}/history", hours=hour_range(records))
    values = [c for c in LOADED_COLUMNS if c not in (*FORECAST_KEY, "insertd_at", "payload_id")]
    adds = first_write_wins(typed, stored, FORECAST_KEY, ARRIVAL, ["payload_id", "pos", *values]).select(
        *FORECAST_KEY, F.col("payload_id").alias("file_id"), "pos", *values, audit_stamp(stamp).alias("insertd_at"))
    # One write: a run that stops before it has added nothing, and after it, all.
    append_partitioned(adds.withColumn("hloc_date", F.to_date("hloc")), f"{out_dir}/history", ["hloc_date"])
    return spark.read.schema(adds.schema).parquet(f"{out_dir}/history").where("file_id is not null").select(*adds.columns)


def hourly_summary_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the hourly municipal summary up to date with landed files; returns
    its new and changed rows.

    The stored summary (the typed table at ``out_dir/hourly_summary``, by default
    in a new scratch folder) has sums and counts for each place, hour and file,
    so means stay exact in any order of files, and no row is ever rewritten.
    What earlier payloads gave is put in first, without a file.  A file that the
    table holds is never counted again, so a second run changes nothing."""
    table = table_at(spark, "hourly_summary", f"{out_dir or scratch_dir(spark, 'hourly_summary')}/hourly_summary")

    def insert(typed: DataFrame, file_id: Column) -> None:
        parts = keyed(typed).groupBy(*FORECAST_KEY, file_id.alias("file_id")).agg(
            F.count("*").alias("n_records"), *(f(m).alias(f"{name}_{m}") for m in MEASURES.values() for name, f in (("sum", F.sum), ("n", F.count))))
        insert_by_columns(spark, parts, table, parts.columns)

    if spark.table(table).where("file_id is null").isEmpty():
        insert(typed_feed(spark, tables_dir), F.lit(None).cast("long"))
    applied = written(spark.table(table).select("file_id").distinct().where("file_id is not null"), "applied_files")
    judged = _judged(spark, tables_dir, with_records=True).join(applied, "file_id", "left_anti")
    insert(type_records(_records(judged)), F.col("payload_id"))

    fresh = F.col("file_id").isNotNull() & F.col("old").isNull()
    parts = spark.table(table).join(applied.withColumn("old", F.lit(True)), "file_id", "left")
    means = [F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(name) for name, m in MEASURES.items()]
    return parts.groupBy(*FORECAST_KEY).agg(
        F.when(F.bool_and(fresh), "new").otherwise("updated").alias("change"), *means, F.sum("n_records").alias("n_records"),
        F.sum(F.when(fresh, F.col("n_records")).otherwise(0)).alias("n_added")).where("n_added > 0")


def all_or_nothing_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load each accepted payload whole, or not at all when one of its records
    breaks a rule of the history table.  History is appended in
    ``out_dir/history`` (``out_dir`` is a new scratch folder by default), and
    the records that stopped a payload are in ``out_dir/bad_records``."""
    out_dir = out_dir or scratch_dir(spark, "all_or_nothing")
    too_long = [F.coalesce(F.char_length(f), F.lit(0)) > MAX_TEXT_LENGTH for f in TEXT_FIELDS]
    unreadable = F.col("hloc").isNotNull() & parse_local_hour(F.col("hloc")).isNull()
    bad = unreadable
    for rule in too_long:
        bad = bad | rule
    records = written(accepted(spark, tables_dir).withColumn("bad", bad), "judged_records")
    records.where("bad").drop("bad").write.mode("overwrite").parquet(f"{out_dir}/bad_records")
    counts = records.groupBy("payload_id", "fetched_at").agg(F.count_if("bad").alias("n_bad"))
    whole = type_records(records).join(counts.where("n_bad = 0").select("payload_id"), "payload_id")
    span = hour_range(records)
    adds = intended_additions(whole, stored_history(spark, tables_dir, f"{out_dir}/history", hours=span))
    fresh = scratch_dir(spark, "whole_payloads")
    adds.write.parquet(fresh)
    adds = spark.read.schema(adds.schema).parquet(fresh)
    append_partitioned(adds.withColumn("hloc_date", F.to_date("hloc")), f"{out_dir}/history", ["hloc_date"])
    return counts.join(adds.groupBy("payload_id").agg(F.count("*").alias("n")), "payload_id", "left").select(
        "payload_id", "fetched_at", F.when(F.col("n_bad") > 0, "aborted").otherwise("loaded").alias("outcome"), "n_bad",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_added"))


MUNICIPAL_COLUMNS = ["cve_ent", "cve_mun", "value_mun"]


_CSV_ROWS = "missing array<string>, rows array<struct<line: int, cve_ent: string, cve_mun: string, value_mun: string>>"


def _csv_rows(bodies: pd.Series) -> pd.DataFrame:
    """The columns that a CSV file lacks, or else its rows."""
    csv.field_size_limit((1 << 31) - 1)  # other columns may hold anything

    def read(body: bytes) -> tuple[list[str], list[dict]]:
        lines = [row for row in csv.reader(io.StringIO((body or b"").decode(), newline="")) if row]
        header = lines[0] if lines else []
        missing = [c for c in MUNICIPAL_COLUMNS if c not in header]
        at = {c: header.index(c) for c in MUNICIPAL_COLUMNS if c in header}
        return missing, [] if missing else [
            {"line": i, **{c: row[k] if k < len(row) else None for c, k in at.items()}} for i, row in enumerate(lines[1:])]
    return pd.DataFrame([read(b) for b in bodies], columns=["missing", "rows"])


def municipal_values_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Municipal values after the revisions in newly landed CSV files, written
    to ``values`` in a new folder of this run under ``out_dir`` (a scratch folder
    by default); files that lack a column are in ``rejected_files`` beside it."""
    out_dir = f"{out_dir or scratch_dir(spark, 'municipal_values')}/{uuid.uuid4().hex}"
    files = spark.read.parquet(table_path(tables_dir, "municipal_files")).select("file_id", "file", F.pandas_udf(_csv_rows, _CSV_ROWS)("body").alias("c"))
    files.where(F.size("c.missing") > 0).select("file_id", "file", "c.missing").write.parquet(f"{out_dir}/rejected_files")
    revised = files.select("file_id", F.explode("c.rows").alias("r")).select(
        F.col("r.cve_ent").try_cast("int").alias("cve_ent"), F.col("r.cve_mun").try_cast("int").alias("cve_mun"),
        F.col("r.value_mun").try_cast("long").alias("value_mun"), "file_id", F.lit(1).alias("rank"), F.col("file_id").alias("file_no"), F.col("r.line").alias("line_no"))
    given = read_table(spark, tables_dir, "municipal_values").select(
        "cve_ent", "cve_mun", "value_mun", F.lit(None).cast("long").alias("file_id"), F.lit(0).alias("rank"), F.col("file_no").cast("long").alias("file_no"), "line_no")
    last = F.max_by(F.struct("value_mun", "file_id"), F.struct("rank", "file_no", "line_no"))
    values = given.unionByName(revised).groupBy("cve_ent", "cve_mun").agg(last.alias("w"), F.count("file_id").alias("n_revisions")).select(
        "cve_ent", "cve_mun", "w.value_mun", "w.file_id", "n_revisions")
    values.write.parquet(f"{out_dir}/values")
    return spark.read.schema(values.schema).parquet(f"{out_dir}/values")
