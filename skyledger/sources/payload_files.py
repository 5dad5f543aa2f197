"""Landed feed payloads: one gzipped JSON array of flat objects per file.

Fields are read as text with an explicit schema: an inferred or numeric
schema would turn quoted numbers (``"2.5"``) into NULL without a trace.  A
body that is not gzip, or an empty array, yields no rows; an undecodable
(e.g. truncated) array yields one row holding its raw text in
``corrupt_record``, which the payload gate turns into a ``corrupt`` verdict.
Gzip data that is damaged or cut off yields such a row as well, with what is
wrong with it.
A gzip file cannot be split, so a scan parallelises by file count.
"""

from __future__ import annotations

import gzip
import io
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.schemas import FEED_TEXT_SCHEMA

PAYLOAD_FILE_SCHEMA = T.StructType(list(FEED_TEXT_SCHEMA.fields) + [T.StructField("corrupt_record", T.StringType())])


#: Files are checked in pieces of this size.
CHECKED_BYTES = 1 << 20


def read_payload_files(spark: SparkSession, landing_root: str, pattern: str = "**/*.gz") -> DataFrame:
    """Records of every payload file under ``landing_root``, with ``file``
    (the path relative to the root, as the manifest names it) and ``pos``,
    the record's place in its JSON array."""
    root = landing_root.rstrip("/")
    raw = (
        spark.read.schema(PAYLOAD_FILE_SCHEMA)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "corrupt_record")
        .option("ignoreCorruptFiles", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern.rsplit("/", 1)[-1])
        .json(root)
    )
    path = F.col("_metadata.file_path")
    rel = F.regexp_replace(path, r"^.*?" + _escape(root.split("://")[-1]) + "/", "")
    # A multi-line JSON file is read whole, in order, by one task: the
    # increasing id minus the file's first id is the position in the array.
    seq = F.monotonically_increasing_id()
    tagged = raw.select("*", rel.alias("file"), seq.alias("_seq"))
    first = F.min("_seq").over(Window.partitionBy("file"))
    records = tagged.select(
        "file", (F.col("_seq") - first).cast("int").alias("pos"), *FEED_TEXT_SCHEMA.fieldNames(), "corrupt_record"
    )
    # The reader above passes over damaged files without a word.
    bodies = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern.rsplit("/", 1)[-1]).load(root)
    damage = bodies.select(F.regexp_replace("path", r"^.*?" + _escape(root.split("://")[-1]) + "/", "").alias("file"), F.pandas_udf(_damage, "string")("content").alias("corrupt_record"))
    return records.unionByName(damage.where("corrupt_record is not null"), allowMissingColumns=True)


def _damage(bodies: pd.Series) -> pd.Series:
    """What is wrong with gzip data; null for whole data and for other bodies."""
    def check(body: bytes) -> str | None:
        try:
            with gzip.open(io.BytesIO(body)) as file:
                while body.startswith(b"\x1f\x8b") and file.read(CHECKED_BYTES):
                    pass
        except (OSError, EOFError, zlib.error) as e:
            return str(e)
        return None
    return bodies.map(check)


def attach_payload_ids(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """Key file records by the manifest's ``payload_id`` (a file the manifest
    does not list is not loaded)."""
    return records.join(payloads.select("payload_id", "file"), "file").drop("file")


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)
