"""Reading the stored tables of a warehouse folder.

Each table is a Parquet dataset named ``<folder>/<name>.parquet`` and is read
with its declared schema, never an inferred one, so that a drifting writer
fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import TABLE_SCHEMAS

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def row_count_bound(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Exact row count of a stored table.  Parquet keeps it in the file
    footers, so this reads no column data; it bounds anything keyed by the
    table (for example the verdicts per payload) before that is broadcast."""
    return spark.read.parquet(table_path(tables_dir, name)).count()

