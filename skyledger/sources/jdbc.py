"""Relational databases over JDBC: append a table, read it back in parallel.

The database must be reachable from every executor (a shared server); the
JDBC driver jar must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10_000, writers: int | None = None) -> None:
    """Append ``df`` to ``table``; each partition writes over its own
    connection in batches.  ``writers`` caps concurrent connections."""
    out = df.coalesce(writers) if writers else df
    out.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                     properties: dict[str, str]) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of a numeric column.

    The bounds come from the table itself, so every row falls in a range;
    rows with a NULL ``column`` are read by the first range."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=properties
    ).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=partitions, properties=properties)


def nothing_lost(written: DataFrame, read_back: DataFrame) -> bool:
    """True when the two frames are equal as multisets of rows."""
    return written.exceptAll(read_back).limit(1).count() == 0 and read_back.exceptAll(written).limit(1).count() == 0
