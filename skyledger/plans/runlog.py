"""Run-log jobs over task run events and the status table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import runlog as ops
from skyledger.session import scratch_dir
from skyledger.sources.sinks import write_new_table
from skyledger.sources.tables import read_table, table_path

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_events")


def run_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run-log record per distinct event."""
    return ops.flatten(ops.distinct_events(_events(spark, tables_dir)))


def task_status_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The status table after merging every run event, written to ``out_dir``
    (a new scratch folder by default), never over the table being read."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = ops.refresh_status(read_table(spark, tables_dir, "task_log"), _events(spark, tables_dir), n)
    out_dir = out_dir or scratch_dir(spark, "task_status")
    write_new_table(out, out_dir, [table_path(tables_dir, "task_log")])
    return spark.read.schema(out.schema).parquet(out_dir)


def task_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duration_stats(_events(spark, tables_dir))


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.retry_outcomes(_events(spark, tables_dir))


def task_log_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.key_counts(_events(spark, tables_dir), read_table(spark, tables_dir, "task_log"))


def daily_job_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_health(_events(spark, tables_dir))


def task_log_duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_pairs(read_table(spark, tables_dir, "task_log"))

# Reference SQL (DuckDB) over the stored tables as views.
_EVENTS = "(SELECT DISTINCT ON (seq) * FROM run_events ORDER BY seq)"

RUN_EVENT_LOG_SQL = f"""
SELECT seq, dag.dag_id AS dag_id, task, CASE WHEN ok THEN 'success' ELSE 'failed' END AS state,
       timezone('UTC', start_date) - INTERVAL 5 HOUR AS last_timestamp,
       CASE WHEN duration IS NULL THEN timezone('UTC', observed_at) ELSE timezone('UTC', end_date) END
         - INTERVAL 5 HOUR AS finished_at,
       coalesce(duration, (epoch_us(observed_at) - epoch_us(start_date)) / 1000000.0) AS duration,
       CASE WHEN exception IS NULL THEN 'N/A'
            WHEN exception_details IS NULL THEN exception
            ELSE exception || chr(10) || ' Details: ' || exception_details END AS exception,
       dag.owner AS owner, operator, dag.cron AS cron, observed_at
FROM {_EVENTS}
"""

TASK_DURATION_STATS_SQL = f"""
SELECT dag.dag_id AS dag_id, task, count(*) AS n_attempts, count(*) FILTER (WHERE NOT ok) AS n_failed,
       count(*) FILTER (WHERE duration IS NULL) AS n_killed, avg(duration) AS avg_duration,
       max(duration) AS max_duration, min(start_date) AS first_start, max(start_date) AS last_start
FROM {_EVENTS} GROUP BY dag.dag_id, task
"""

RETRY_OUTCOMES_SQL = f"""
SELECT seq, dag_id, task, next_seq, recovered, gap_seconds FROM (
  SELECT seq, dag.dag_id AS dag_id, task, ok,
         lead(seq) OVER w AS next_seq, lead(ok) OVER w AS recovered,
         (epoch_us(lead(start_date) OVER w) - epoch_us(start_date)) / 1000000.0 AS gap_seconds
  FROM {_EVENTS}
  WINDOW w AS (PARTITION BY dag.dag_id, task ORDER BY start_date, seq))
WHERE NOT ok
"""

TASK_LOG_KEY_COUNTS_SQL = """
WITH pairs AS (SELECT DISTINCT dag.dag_id AS dag_id, task FROM run_events),
     c AS (SELECT dag, task, count(*) AS n FROM task_log GROUP BY dag, task)
SELECT p.dag_id, p.task, coalesce(c.n, 0)::BIGINT AS n_rows
FROM pairs p LEFT JOIN c ON c.dag = p.dag_id AND c.task = p.task
"""

DAILY_JOB_HEALTH_SQL = f"""
SELECT dag.dag_id AS dag_id, CAST(timezone('UTC', start_date) AS DATE) AS day, count(*) AS n_attempts,
       count(*) FILTER (WHERE NOT ok) AS n_failed, count(DISTINCT task) AS n_tasks,
       coalesce(sum(duration), 0)::DOUBLE AS total_duration
FROM {_EVENTS} GROUP BY dag.dag_id, CAST(timezone('UTC', start_date) AS DATE)
"""

TASK_LOG_DUPLICATE_PAIRS_SQL = """
SELECT dag, task, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM task_log GROUP BY dag, task HAVING count(*) > 1
"""

STATUS_OF_EVENTS_SQL = f"""
WITH f AS ({RUN_EVENT_LOG_SQL})
SELECT dag_id AS dag, task, arg_max_null(last_timestamp, seq) AS last_timestamp, arg_max_null(state, seq) AS state,
       arg_max_null(exception, seq) AS exception, arg_max_null(owner, seq) AS owner, arg_max_null(finished_at, seq) AS finished_at,
       arg_max_null(duration, seq) AS duration, arg_max_null(operator, seq) AS operator, arg_max_null(cron, seq) AS cron,
       min(observed_at) AS inserted_at
FROM f GROUP BY dag_id, task
"""
