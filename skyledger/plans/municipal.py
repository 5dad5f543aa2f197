"""Municipal value jobs: load the files, keep the current value per place and
find conflicts between the files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import municipal as ops
from skyledger.sources.csv import read_municipal_files
from skyledger.sources.sinks import overwrite_partitions
from skyledger.sources.tables import read_table

def municipal_files_load(spark: SparkSession, paths: Sequence[str], table_dir: str, run_hour: str) -> DataFrame:
    """Append header CSV files to the municipal table under ``run_hour``.  The
    run owns that partition and overwrites it, so a retry adds nothing twice."""
    rows = read_municipal_files(spark, paths)  # fails on a missing column before anything is written
    overwrite_partitions(rows.withColumn("run_hour", F.lit(run_hour)), table_dir, ["run_hour"])
    return spark.read.parquet(table_dir).filter(F.col("run_hour") == run_hour).drop("run_hour")

def municipal_current_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.current_values(read_table(spark, tables_dir, "municipal_values"))

def municipal_value_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.value_conflicts(read_table(spark, tables_dir, "municipal_values"))

# Reference SQL (DuckDB) over the stored tables as views.
MUNICIPAL_CURRENT_VALUES_SQL = """
SELECT cve_ent, cve_mun, arg_max_null(value_mun, [file_no, line_no])::DOUBLE AS value,
       arg_max(file_no, [file_no, line_no]) AS version
FROM municipal_values GROUP BY cve_ent, cve_mun
"""

MUNICIPAL_VALUE_CONFLICTS_SQL = """
WITH s AS (
  SELECT cve_ent, cve_mun,
         count(*) FILTER (WHERE file_no = 1) AS n_file1, count(*) FILTER (WHERE file_no = 2) AS n_file2,
         list_sort(list_distinct(list(coalesce(value_mun::VARCHAR, 'null')) FILTER (WHERE file_no = 1))) AS s1,
         list_sort(list_distinct(list(coalesce(value_mun::VARCHAR, 'null')) FILTER (WHERE file_no = 2))) AS s2
  FROM municipal_values GROUP BY cve_ent, cve_mun
)
SELECT cve_ent, cve_mun, n_file1, n_file2, coalesce(s1, []) <> coalesce(s2, []) AS values_differ,
       (n_file1 > 1 OR n_file2 > 1) AS repeated
FROM s
WHERE n_file1 > 1 OR n_file2 > 1 OR (n_file1 > 0 AND n_file2 > 0 AND coalesce(s1, []) <> coalesce(s2, []))
"""
