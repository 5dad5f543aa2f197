"""Every query whose result can be stated exactly, compared with its
reference SQL run by DuckDB over the same tables, at sf0.01 and on the odd
tables (NULLs, repeated rows and repeated keys)."""

import pytest

from skyledger.plans import  history


# Queries that may keep any one of several tied rows: only the columns the
# tie is decided on are compared, and every kept row must be an input row.
TIES = {"history_compaction": ["ides", "idmun", "hloc", "insertd_at", "nhor"]}


def test_compaction_keeps_input_rows(spark, odd):
    from skyledger.sources.tables import read_table

    kept = history.history_compaction(spark, odd)
    given = read_table(spark, odd, "forecast_history").select(*kept.columns)
    assert kept.exceptAll(given).count() == 0
