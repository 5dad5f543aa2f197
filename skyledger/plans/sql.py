"""SQL over the stored tables, with bound parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.tables import read_table

# Tables a caller's statement may name.
SQL_TABLES = ["forecast_history", "task_log", "municipal_values"]

# Statement run when the caller gives none: history rows and mean
# temperature per state for hours at or after a bound parameter.
DEFAULT_STATEMENT = """
SELECT h.ides, count(*) AS n_rows, avg(h.temp) AS avg_temp,
       count(DISTINCT h.idmun) AS n_municipalities
FROM forecast_history h
WHERE h.hloc >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY h.ides
"""

# Default binding: every stored hour.
DEFAULT_ARGS = {"since": "2000-01-01 00:00:00"}


def sql_over_tables(spark: SparkSession, tables_dir: str, statement: str = DEFAULT_STATEMENT,
                    args: dict | None = None) -> DataFrame:
    """Run ``statement`` with named parameters bound by Spark (never pasted
    into the text) over temp views of the stored tables.  Values are bound
    as data, so quotes or apostrophes in them cannot change the statement.
    The views are gone once the statement is analysed, so they never hide
    catalog tables of the same names from later statements."""
    for name in SQL_TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    if args is None and statement is DEFAULT_STATEMENT:
        args = DEFAULT_ARGS
    try:
        return spark.sql(statement, args=args or {})
    finally:
        for name in SQL_TABLES:
            spark.catalog.dropTempView(name)
