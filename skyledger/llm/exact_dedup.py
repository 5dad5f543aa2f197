"""Exact deduplication with two Bloom passes.

The first pass puts the hash of every text into a Bloom filter whose cells
remember whether they were hit once or more often.  The second asks the
filter about every row: a text that occurs once almost always has a cell that
was hit once, and its row passes straight through.  Only the other rows are
shuffled and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.text import WHITE
from skyledger.sources.sinks import written
from skyledger.sources.tables import read_table

#: The filter is cut into segments, so that many tasks can fill it.
SEGMENTS, SEGMENT_CELLS = 128, 1 << 20
PROBES = 3


def _cells(hashes: np.ndarray) -> np.ndarray:
    """The cells of each hash within its segment, one row per hash."""
    return np.stack([(hashes >> np.uint64(20 * k)) & np.uint64(SEGMENT_CELLS - 1) for k in range(PROBES)], axis=1)


def _segment(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(57)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each hash of a batch once, with whether it came more than once, so that
    a text with very many copies is a few rows per task."""
    for batch in batches:
        found, times = np.unique(batch.column(0).to_numpy().view(np.uint64), return_counts=True)
        yield pa.record_batch({
            "segment": _segment(found).astype(np.int32),
            "hash": found.view(np.int64),
            "times": np.minimum(times, 2).astype(np.int32),
        })


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of this task's segments that were hit more than once."""
    hits: dict[int, np.ndarray] = {}
    for batch in batches:
        segment, hashes, times = (batch.column(i).to_numpy() for i in range(3))
        for s in np.unique(segment):
            own = segment == s
            cells = np.repeat(_cells(hashes[own].view(np.uint64)).astype(np.int64), times[own], axis=0)
            found, n = np.unique(cells, return_counts=True)
            seen = hits.setdefault(int(s), np.zeros(SEGMENT_CELLS, np.uint8))
            seen[found] = np.minimum(seen[found] + n, 2)
    for s, seen in hits.items():
        yield pa.record_batch({"segment": pa.array([s], pa.int32()), "cells": pa.array([np.packbits(seen == 2).tobytes()])})


def _repeated_cells(hashes: DataFrame) -> np.ndarray:
    """One bit per cell, 16 MB whatever the input: was it hit twice or more?"""
    filled = (
        hashes.mapInArrow(_combine, "segment int, hash long, times int")
        .repartition(SEGMENTS, "segment")
        .mapInArrow(_fill, "segment int, cells binary")
    )
    bits = np.zeros((SEGMENTS, SEGMENT_CELLS // 8), np.uint8)
    for row in filled.collect():
        bits[row.segment] = np.frombuffer(row.cells, np.uint8)
    return bits


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree in everything but white space; a null text
    counts as empty.  The row with the longest original text stays, then the
    one with the smallest id.  A null id comes last.  Rows that repeat an id as
    well as a text share one decision.  An empty table gives no rows.

    The filter has a fixed size.  Beyond about a hundred million texts it
    lets more single rows into the shuffle; the result stays the same.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = written(docs.select(
        F.col(id_col).alias("id"),
        F.char_length(text).alias("chars"),
        F.unhex(F.sha2(F.regexp_replace(text, f"[{WHITE}]+", ""), 256)).alias("digest"),
    ), "text_digests").withColumn("hash", F.xxhash64("digest"))

    cells = docs.sparkSession.sparkContext.broadcast(_repeated_cells(marks.select("hash")))

    @F.pandas_udf("boolean")
    def maybe_repeated(hashes: pd.Series) -> pd.Series:
        values = hashes.to_numpy().view(np.uint64)
        at, segment = _cells(values), _segment(values)
        bits = cells.value[segment[:, None], at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)
        return pd.Series((bits & 1).all(axis=1))

    asked = marks.withColumn("asked", maybe_repeated("hash"))
    once = asked.where(~F.col("asked")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    again = asked.where("asked")
    groups = again.groupBy("digest").agg(
        F.min(F.struct(-F.col("chars"), F.col("id").isNull(), "id")).getField("id").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    compared = again.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    return once.unionByName(compared).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which one stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
