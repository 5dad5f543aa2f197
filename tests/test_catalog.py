"""Stored tables created if absent and filled by column list.  Rows are
made up for the test."""

import datetime as dt
import tempfile

import pytest


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    from skyledger.session import checkpoint_root, scratch_dir

    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a.startswith(root + "/skyledger/job/") and b.startswith(root + "/skyledger/job/") and a != b
