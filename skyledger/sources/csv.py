"""Municipal CSV files: header files bound by column name, with a declared
schema, tagged with their place in the listed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import MUNICIPAL_CSV_SCHEMA

class HeaderMismatch(ValueError):
    """A CSV file's header lacks a declared column."""


def read_header_csv(spark: SparkSession, path: str, schema=MUNICIPAL_CSV_SCHEMA) -> DataFrame:
    """One header CSV file, columns bound by header name (any order) and cast
    to the declared types; a missing column fails the load."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise HeaderMismatch(f"{path}: header lacks {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_municipal_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All rows of the listed files, repeats kept, with ``version`` = the
    file's 1-based place in ``paths``.  The loop is over file names only;
    each file is read by Spark in parallel."""
    frames = [read_header_csv(spark, p).withColumn("version", F.lit(i + 1)) for i, p in enumerate(paths)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
