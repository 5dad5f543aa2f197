"""The command line runs any job and writes its result."""

import os
import tempfile

from skyledger.__main__ import main


def test_runs_a_job_into_a_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="skyledger-cli-") + "/gate"
    main(["payload_gate", "--tables", sf001, "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf001, "payloads.parquet")).count()


def test_passes_the_folder_to_a_job_that_writes(spark, sf001):
    out = tempfile.mkdtemp(prefix="skyledger-cli-") + "/recent"
    main(["recent_weather_by_municipality", "--tables", sf001, "--out", out, "--as-of", "2024-05-15T12:00"])
    assert os.path.isdir(os.path.join(out, "recent_weather", "run_hour=2024-05-15T12"))
