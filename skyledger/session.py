"""Session helpers: a local session for tests and tools, and the shared
folder where jobs keep checkpoints and their own intermediate tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
MIN_SCAN_TASKS_CONF = "spark.sql.files.minPartitionNum"

# Rows that a task sorts or groups at a time.  Files of repeated texts compress so
# well that a task's usual share of bytes can hold millions.
TASK_ROWS = 400_000


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "skyledger") -> SparkSession:
    """A local session pinned to UTC, with the web UI off and AQE on."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("SKYLEDGER_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names storage every executor can reach and the
    jobs use it as it is.  Only when it is unset (a local session or a test)
    is a fresh local folder taken and recorded in the session; on a cluster,
    where executors couldn't see it, that is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF)
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="skyledger-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/skyledger/{name}/{uuid.uuid4().hex}"


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Enough tasks for ``rows`` rows at ``TASK_ROWS`` each, and for every core."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def in_small_tasks(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of at most ``rows`` rows, dealt out by ``keys`` so that a task's share
    doesn't grow with the table.  Grouping by these keys moves no row again."""
    return df.repartition(tasks_for(df.sparkSession, rows), *keys)


@contextmanager
def small_scan_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """For jobs that run inside: a table of ``rows`` rows is read in tasks whose
    share doesn't grow with it.  The session's setting is put back afterwards."""
    given = spark.conf.get(MIN_SCAN_TASKS_CONF, None)
    spark.conf.set(MIN_SCAN_TASKS_CONF, str(max(int(given or 1), tasks_for(spark, rows))))
    try:
        yield
    finally:
        if given is None:
            spark.conf.unset(MIN_SCAN_TASKS_CONF)
        else:
            spark.conf.set(MIN_SCAN_TASKS_CONF, given)
