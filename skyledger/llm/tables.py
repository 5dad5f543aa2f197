"""Columns of tables that operators add to."""

from __future__ import annotations

from pyspark.sql import DataFrame


def others(df: DataFrame, *taken: str) -> list[str]:
    """The columns of ``df`` but those that new columns of these names replace."""
    return [c for c in df.columns if c.lower() not in {t.lower() for t in taken}]
