"""The landed feed: judge payloads, keep the loadable records and type them.

Records arrive as the elements of one JSON array per payload.  A payload is
loaded only when it is whole: fetched with HTTP 200, with at least one
record and without an undecodable record.  Typing happens once, here, so
every consumer reads numbers and hours the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_wall_to_instant
from skyledger.functions.parsing import parse_double, parse_int, parse_local_hour
from skyledger.operators.common import checked_broadcast
from skyledger.schemas import (
    DOUBLE_FIELDS, FEED_FIELDS, INT_FIELDS, MAX_TEXT_LENGTH, NUMERIC_FIELDS, TEXT_FIELDS,
)
from skyledger.sources.sinks import written

# Verdicts given to a landed payload, in the order they are tested.
HTTP_ERROR, NO_ROWS, CORRUPT, OK = "http_error", "no_rows", "corrupt", "ok"

# Column order of typed records.
TYPED_COLUMNS = [
    "payload_id", "pos", "fetched_at", "ides", "idmun", "nmun", "nes", "hloc", "nhor", "dh",
    "temp", "probprec", "prec", "hr", "dpt", "raf", "velvien", "dirvieng", "dirvienc",
    "desciel", "dsem", "lat", "lon",
]


def record_counts(records: DataFrame) -> DataFrame:
    """Per payload, readable and corrupt record counts (partial aggregation
    on the map side, so only one small row per payload is shuffled).

    The readable count names a real field (``hloc``): a JSON scan that reads
    nothing but the corrupt-record column is refused by Spark."""
    return records.groupBy("payload_id").agg(
        F.count(F.when(F.col("corrupt_record").isNull(), F.col("hloc").isNull())).alias("n_records"),
        F.count("corrupt_record").alias("n_corrupt"),
    )


def verdict(status: Column, n_records: Column, n_corrupt: Column) -> Column:
    return (
        F.when(status != 200, F.lit(HTTP_ERROR))
        .when(n_records + n_corrupt == 0, F.lit(NO_ROWS))
        .when(n_corrupt > 0, F.lit(CORRUPT))
        .otherwise(F.lit(OK))
    )


def payload_gate(payloads: DataFrame, records: DataFrame) -> DataFrame:
    """One verdict per landed payload: ``http_error`` when the fetch was not
    200, ``no_rows`` without any record (empty array or a body that is not
    gzip), ``corrupt`` when any record could not be decoded, else ``ok``.
    A payload that repeats another's content is judged on its own."""
    counts = record_counts(records)
    j = payloads.join(counts, "payload_id", "left")
    n_rec = F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint")
    n_cor = F.coalesce(F.col("n_corrupt"), F.lit(0)).cast("bigint")
    return j.select(
        "payload_id", "file", "status",
        verdict(F.col("status"), n_rec, n_cor).alias("verdict"),
        n_rec.alias("n_records"), n_cor.alias("n_corrupt"),
        "fetched_at",
    )


def accepted_records(records: DataFrame, gate: DataFrame, payload_bound: int) -> DataFrame:
    """Records of payloads judged ``ok``, with the payload's ``fetched_at``.

    The verdict side has one row per payload, so ``payload_bound`` (the row
    count of the payload manifest) bounds it before it is broadcast."""
    ok = gate.filter(F.col("verdict") == OK).select("payload_id", "fetched_at")
    return records.join(checked_broadcast(ok, payload_bound), "payload_id")


def type_records(accepted: DataFrame) -> DataFrame:
    """Typed columns from the text fields; text fields are kept exactly."""
    cols = {
        "payload_id": F.col("payload_id"),
        "pos": F.col("pos"),
        "fetched_at": F.col("fetched_at"),
        "hloc": parse_local_hour(F.col("hloc")),
    }
    for f in INT_FIELDS:
        cols[f] = parse_int(F.col(f))
    for f in DOUBLE_FIELDS:
        cols[f] = parse_double(F.col(f))
    for f in TEXT_FIELDS:
        cols[f] = F.col(f)
    return accepted.select(*[cols[c].alias(c) for c in TYPED_COLUMNS])


def _typed_value(field: str) -> Column:
    if field == "hloc":
        return parse_local_hour(F.col(field))
    if field in INT_FIELDS:
        return parse_int(F.col(field))
    return parse_double(F.col(field))


def constraint_violations(accepted: DataFrame, max_text: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Every (record, column, reason) that breaks a target-table rule:
    ``missing`` key text, numeric or hour text that is ``unreadable``, or
    text ``too_long`` for its column (counted in code points)."""
    checks: list[Column] = []

    def check(cond: Column, field: str, reason: str) -> None:
        checks.append(F.when(cond, F.struct(F.lit(field).alias("column_name"), F.lit(reason).alias("reason"))))

    for f in ["ides", "idmun", "hloc"]:
        check(F.col(f).isNull(), f, "missing")
    for f in NUMERIC_FIELDS + ["hloc"]:
        check(F.col(f).isNotNull() & _typed_value(f).isNull(), f, "unreadable")
    for f in TEXT_FIELDS:
        check(F.length(F.col(f)) > max_text, f, "too_long")
    return accepted.select(
        "payload_id", "pos", F.explode(F.array_compact(F.array(*checks))).alias("v")
    ).select("payload_id", "pos", "v.column_name", "v.reason")


class ConstraintViolation(ValueError):
    """Raised before a write when rows break a rule of the target table."""


def require_no_violations(violations: DataFrame, columns: list[str], what: str = "load") -> None:
    """Fail the load, before anything is written, when a violation touches a
    not-null or length-limited column of the target table."""
    hit = violations.filter(F.col("column_name").isin(columns)).limit(1).collect()
    if hit:
        r = hit[0].asDict()
        raise ConstraintViolation(f"{what} stopped before writing: {r}")


def quarantine(records: DataFrame, gate: DataFrame, payload_bound: int) -> DataFrame:
    """Records of status-200 payloads that cannot be loaded, with the first
    reason that applies: ``corrupt``, ``rejected_payload`` or ``no_key``.
    The verdicts (one row per payload) are broadcast when ``payload_bound``
    shows they are few, so records are never shuffled for this join."""
    g = gate.filter(F.col("status") == 200).select("payload_id", "verdict")
    j = records.join(checked_broadcast(g, payload_bound), "payload_id")
    no_key = (
        parse_int(F.col("ides")).isNull()
        | parse_int(F.col("idmun")).isNull()
        | parse_local_hour(F.col("hloc")).isNull()
    )
    reason = (
        F.when(F.col("corrupt_record").isNotNull(), F.lit("corrupt"))
        .when(F.col("verdict") != OK, F.lit("rejected_payload"))
        .when(no_key, F.lit("no_key"))
    )
    return (
        j.select("payload_id", "pos", reason.alias("reason"), "corrupt_record")
        .filter(F.col("reason").isNotNull())
        .select("payload_id", "pos", "reason",
                F.when(F.col("reason") == "corrupt", F.col("corrupt_record")).alias("raw"))
    )


def quality_report(accepted: DataFrame) -> DataFrame:
    """Per accepted payload: records, missing temperatures, unreadable hours,
    municipalities, forecast-hour range and repeated records.

    Records are first grouped on a 128-bit hash of all their raw fields, so
    repeats collapse before typing, the second level counts distinct records
    directly, and only the fields it needs are shuffled."""
    marked = _marked(FEED_FIELDS)
    wide = [F.xxhash64(*marked).alias("_a"), F.xxhash64(F.lit(1), *marked).alias("_b")]
    raw = accepted.groupBy("payload_id", "fetched_at", "temp", "hloc", "ides", "idmun", *wide).agg(F.count(F.lit(1)).alias("_c"))
    typed = raw.select(
        "payload_id", "fetched_at", "_c",
        parse_double(F.col("temp")).alias("temp"),
        parse_local_hour(F.col("hloc")).alias("hloc"),
        parse_int(F.col("ides")).alias("ides"),
        parse_int(F.col("idmun")).alias("idmun"),
    )
    place = F.when(F.col("ides").isNotNull() & F.col("idmun").isNotNull(), F.struct("ides", "idmun"))
    return typed.groupBy("payload_id", "fetched_at").agg(
        F.sum("_c").cast("bigint").alias("n_records"),
        F.coalesce(F.sum(F.when(F.col("temp").isNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("n_null_temp"),
        F.coalesce(F.sum(F.when(F.col("hloc").isNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("n_bad_hloc"),
        F.count_distinct(place).alias("n_municipalities"),
        F.min("hloc").alias("min_hloc"),
        F.max("hloc").alias("max_hloc"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
    )


def payload_lateness(typed: DataFrame) -> DataFrame:
    """How late each payload landed after the first hour it forecasts.

    A record's UTC hour is its local hour minus its offset ``dh``; lateness
    is whole minutes from the earliest such hour to ``fetched_at``, rounded
    down (negative when fetched before)."""
    utc_hour = utc_wall_to_instant(F.col("hloc") - F.make_dt_interval(F.lit(0), F.col("dh")))
    first = (
        typed.filter(F.col("hloc").isNotNull() & F.col("dh").isNotNull())
        .groupBy("payload_id", "fetched_at")
        .agg(F.min(utc_hour).alias("first_hour_utc"))
    )
    minutes = F.floor((F.unix_micros("fetched_at") - F.unix_micros("first_hour_utc")) / F.lit(60_000_000.0))
    return first.select("payload_id", "fetched_at", "first_hour_utc", minutes.cast("bigint").alias("lateness_minutes"))


def _marked(fields: list[str]) -> list[Column]:
    """Fields for a hash, which would skip NULLs: marked, ``('0', NULL)`` is not
    ``(NULL, '0')``."""
    return [F.coalesce(F.concat(F.lit("="), f), F.lit("")) for f in fields]


def record_hashes(records: DataFrame) -> DataFrame:
    """Each record of each payload as a 64-bit hash of its raw text."""
    return records.select("payload_id", F.xxhash64(*_marked([*FEED_FIELDS, "corrupt_record"])).alias("h"))


def payload_contents(hashes: DataFrame, payloads: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per payload, from its distinct record hashes: their number, a hash of
    them all (``content``), and the ``buckets`` that similar payloads share,
    one for each band of a MinHash signature (the minima of ``bands * rows``
    salted re-hashes)."""
    mins = [F.min(F.xxhash64(F.lit(i), F.col("h"))).alias(f"_m{i}") for i in range(bands * rows)]
    whole = F.xxhash64(F.count("*"), F.bit_xor("h"), F.bit_xor(F.xxhash64(F.lit(-1), "h")))
    buckets = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"_m{b * rows + i}") for i in range(rows)]) for b in range(bands)])
    return hashes.groupBy("payload_id").agg(F.count("*").alias("n_distinct"), whole.alias("content"), *mins).join(
        payloads.select("payload_id", "fetched_at"), "payload_id").select(
        "payload_id", "fetched_at", "n_distinct", "content", buckets.alias("buckets"))


def resends(records: DataFrame, payloads: DataFrame, min_jaccard: float = 0.9, n_hashes: int = 32,
            bands: int = 8) -> DataFrame:
    """Payloads whose distinct records overlap an earlier payload's with a
    Jaccard similarity of at least ``min_jaccard``, with the earliest such
    payload, the exact similarity and the delay between the fetches.

    Similar payloads share buckets (MinHash banding).  A payload is compared,
    record by record, with the earlier payloads of its buckets, of which exact
    copies count as one: the earliest first, then in rounds of twice as many,
    until one is similar enough or none is left."""
    hashes = written(record_hashes(records).distinct(), "payload_records")
    contents = written(payload_contents(hashes, payloads, bands, n_hashes // bands), "payload_contents")
    later = contents.select("payload_id", "fetched_at", "n_distinct", F.explode("buckets").alias("bucket"))
    in_bucket = contents.select("content", F.explode("buckets").alias("bucket"), F.struct("fetched_at", "payload_id", "n_distinct").alias("original"))
    earliest = in_bucket.groupBy("bucket", "content").agg(F.min("original").alias("original"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("original"))
    earliest = written(earliest.select("bucket", "original", place.alias("place")), "payload_buckets")

    found = contents.sparkSession.createDataFrame(
        [], "payload_id long, fetched_at timestamp, _o struct<original_fetched_at: timestamp, original_payload_id: long, "
            "shared_records: long, jaccard: double, delay_minutes: long>")
    own, original = F.struct("fetched_at", "payload_id"), F.struct("original.fetched_at", "original.payload_id")
    known = F.struct("_o.original_fetched_at", "_o.original_payload_id")
    first, n = 1, 1
    while True:
        pairs = written(
            later.join(earliest.where(F.col("place").between(first, first + n - 1)), "bucket").where(original < own)
            .join(found.select("payload_id", "_o"), "payload_id", "left").where(F.col("_o").isNull() | (original < known))
            .select("payload_id", "fetched_at", "n_distinct", F.col("original.payload_id").alias("original_payload_id"), "original").distinct(), "payload_pairs")
        if pairs.isEmpty():
            break
        theirs = hashes.withColumnRenamed("payload_id", "original_payload_id")
        shared = hashes.join(pairs.select("payload_id", "original_payload_id"), "payload_id").join(theirs, ["original_payload_id", "h"]).groupBy(
            "payload_id", "original_payload_id").agg(F.count("*").alias("shared_records"))
        jaccard = F.col("shared_records") / (F.col("n_distinct") + F.col("original.n_distinct") - F.col("shared_records"))
        delay = (F.unix_micros("fetched_at") - F.unix_micros("original.fetched_at")) / F.lit(60_000_000.0)
        similar = pairs.join(shared, ["payload_id", "original_payload_id"]).where(jaccard >= min_jaccard).select(
            "payload_id", "fetched_at", F.struct(
                F.col("original.fetched_at").alias("original_fetched_at"), "original_payload_id", "shared_records",
                jaccard.alias("jaccard"), F.floor(delay).cast("bigint").alias("delay_minutes")).alias("_o"))
        found = written(found.unionByName(similar).groupBy("payload_id", "fetched_at").agg(F.min("_o").alias("_o")), "payload_resends")
        first, n = first + n, 2 * n
    return found.select(
        "payload_id", "fetched_at", "_o.original_payload_id", "_o.original_fetched_at", "_o.shared_records", "_o.jaccard", "_o.delay_minutes")
