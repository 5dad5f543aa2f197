"""Writers.  Plain Parquet and CSV have no transactions, so every write is
shaped to be safe to replay: a run owns its partition and overwrites only
that, appends are filtered against what is stored, and a rewrite of a table
goes to a new location instead of over the files it reads."""

from __future__ import annotations

from pyspark.sql.utils import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.session import scratch_dir


def written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` as a stored table under the shared scratch folder: computed once,
    and still there when an executor is lost."""
    path = scratch_dir(df.sparkSession, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty frame the optimizer can see is empty, so joins against it and
    unions with it are removed from the plan rather than executed."""
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).select(*cols).where(F.lit(False))


def read_parquet_or_empty(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """A stored Parquet table, or an empty frame of ``schema`` when the table
    has not been written yet."""
    if path:
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
    return empty_frame(spark, schema)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet", **options) -> None:
    """Replace only the partitions ``df`` holds (dynamic overwrite), so a
    retried run rewrites its own partition and leaves the others alone."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols)
    for k, v in options.items():
        w = w.option(k, v)
    w.format(fmt).save(path)


def append_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def write_new_table(df: DataFrame, path: str, source_paths: list[str], partition_cols: list[str] | None = None) -> None:
    """Write a rewritten table to a new location.  Overwriting a path that the
    same plan reads would delete its input mid-job, so that is refused, and
    an existing target is never replaced."""
    norm = path.rstrip("/")
    for s in source_paths:
        s = s.rstrip("/")
        if norm == s or norm.startswith(s + "/") or s.startswith(norm + "/"):
            raise ValueError(f"refusing to write {path!r} over the table it reads ({s!r})")
    w = df.write.mode("errorifexists")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)



def merge_into_buckets(changes: DataFrame, path: str, keys: list[str], schema: T.StructType, n_buckets: int = 64) -> None:
    """Put ``changes`` (one row per key, columns of ``schema``) into a stored
    table, in place of its rows of the same keys.

    The table is partitioned by a hash of the key.  Only the buckets that hold a
    changed key are read and written again; repeated, a merge changes nothing."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
    changes = written(changes.select(*schema.fieldNames()).withColumn("bucket", bucket), "merge_changes")
    touched = [r[0] for r in changes.select("bucket").distinct().collect()]  # n_buckets at most
    if not touched:
        return
    whole = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
    stored = read_parquet_or_empty(changes.sparkSession, path, whole).where(F.col("bucket").isin(touched))
    same = [stored[k].eqNullSafe(changes[k]) for k in keys]
    merged = stored.join(changes, [stored["bucket"] == changes["bucket"], *same], "left_anti").unionByName(changes)
    overwrite_partitions(written(merged, "merged_buckets"), path, ["bucket"])
