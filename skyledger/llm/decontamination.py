"""Benchmark decontamination by greedy string tiling.

Documents that share a run of words with a benchmark item are joined with it.
Then the longest matching runs of words are marked, longest first and never
overlapping, until none is left; what share of the item they cover says whether
the document gives it away, in whatever order the passages stand.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.text import LETTERS, window_hashes, word_hashes
from skyledger.sources.sinks import written
from skyledger.sources.tables import read_table

#: The shortest run of words that counts as a match.
MATCH_WORDS = 5
#: An item is given away from this share of its words on.
COVERAGE = 0.7
#: Bits of the filter that spares most documents the join.
FILTER_BITS = 1 << 25


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, without case and punctuation."""
    return word_hashes((text or "").lower(), LETTERS)


def greedy_tiles(item: np.ndarray, text: np.ndarray, shortest: int = MATCH_WORDS) -> list[tuple[int, int, int]]:
    """Matching runs of words as (start in item, start in text, length), the
    longest first, none overlapping in either.

    Each pass looks for runs of at least ``length`` free words through their
    Karp-Rabin hashes, from half the item's length down to ``shortest``.
    """
    tiles: list[tuple[int, int, int]] = []
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    length = max(shortest, len(item) // 2)
    while True:
        matches = _runs(item, text, free_item, free_text, length)
        taken = False
        for n, a, b in matches:
            if free_item[a:a + n].all() and free_text[b:b + n].all():
                free_item[a:a + n] = free_text[b:b + n] = False
                tiles.append((a, b, n))
                taken = True
        if not taken:
            if length == shortest:
                return sorted(tiles, key=lambda t: (-t[2], t[0], t[1]))
            length = max(shortest, length // 2)


def _runs(item: np.ndarray, text: np.ndarray, free_item: np.ndarray, free_text: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Maximal matching runs of free words, longest first: (length, start in
    item, start in text)."""
    def open_windows(words: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free)])
        at = np.flatnonzero(taken[length:] == taken[:-length]) if len(words) >= length else np.zeros(0, np.int64)
        return at, window_hashes(words, length)[at]

    at_item, hashes = open_windows(item, free_item)
    at_text, others = open_windows(text, free_text)
    shared = np.isin(others, hashes)
    at_text, others = at_text[shared], others[shared]
    order = np.argsort(hashes, kind="stable")
    first, last = (np.searchsorted(hashes[order], others, side) for side in ("left", "right"))
    n = last - first
    if not n.sum():
        return []
    b = np.repeat(at_text, n)
    a = at_item[order[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]]
    # Windows that follow each other in both make up one run.
    along = np.lexsort((a, b - a))
    a, b = a[along], b[along]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(a) != 1) | (np.diff(b) != 1)]))
    sizes = np.diff(np.append(starts, len(a))) + length - 1
    return sorted(zip(sizes.tolist(), a[starts].tolist(), b[starts].tolist()), key=lambda r: (-r[0], r[1], r[2]))


def _seeds(words: np.ndarray, size: int) -> np.ndarray:
    return np.unique(window_hashes(words, size)).view(np.int64)


def leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
    match_words: int = MATCH_WORDS, coverage: float = COVERAGE,
) -> DataFrame:
    """One row per document and benchmark item that it gives away: both ids,
    ``coverage`` (the share of the item's words found in the document in runs of
    at least ``match_words``) and ``tiles``, the runs themselves, as word
    numbers in the item and in the document.

    Words are compared without case and punctuation.  Null and empty texts and
    items of fewer than ``match_words`` words match nothing.  Documents or items
    that repeat an id are told apart by their text; full copies give one row.
    Only documents that share a run with an item are shuffled.
    """
    @F.pandas_udf("array<long>")
    def seeds_of(texts: pd.Series) -> pd.Series:
        return pd.Series([_seeds(words_of(t), match_words) for t in texts])

    items = written(
        benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("item_text")).distinct()
        .withColumn("seeds", seeds_of("item_text")), "benchmark_seeds")
    item_seeds = items.select("item", "item_text", F.explode("seeds").alias("seed"))

    # A filter of fixed size, whatever the size of the benchmark.
    seeds = item_seeds.select(F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1)).cast("int").alias("bit")).distinct().toPandas().bit
    bits = np.zeros(FILTER_BITS, np.uint8)
    bits[seeds.to_numpy(np.int64)] = 1
    bits = np.packbits(bits)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("array<long>")
    def shared_seeds(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> np.ndarray:
            seeds = _seeds(words_of(text), match_words)
            bit = seeds & (FILTER_BITS - 1)
            return seeds[shared.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 == 1]
        return pd.Series([of(t) for t in texts])

    suspects = written(
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("doc_text"))
        .withColumn("seeds", shared_seeds("doc_text")).where(F.size("seeds") > 0)
        .withColumn("copy", F.xxhash64("doc_text")), "suspects")
    pairs = (
        suspects.select("doc", "copy", F.explode("seeds").alias("seed")).join(item_seeds, "seed")
        .select("doc", "copy", "item", "item_text").distinct()
    )

    @F.pandas_udf("coverage double, tiles array<struct<item_word: int, doc_word: int, words: int>>")
    def tile(item_texts: pd.Series, texts: pd.Series) -> pd.DataFrame:
        found = []
        for item_text, text in zip(item_texts, texts):
            item = words_of(item_text)
            tiles = greedy_tiles(item, words_of(text), match_words)
            found.append((sum(n for *_, n in tiles) / len(item), [dict(zip(("item_word", "doc_word", "words"), t)) for t in tiles]))
        return pd.DataFrame(found, columns=["coverage", "tiles"])

    texts = suspects.select("doc", "copy", "doc_text").dropDuplicates(["doc", "copy"])
    tiled = pairs.join(texts, (pairs["doc"].eqNullSafe(texts["doc"])) & (pairs["copy"] == texts["copy"])).select(
        pairs["doc"], "item", tile("item_text", "doc_text").alias("tiled"))
    return tiled.where(F.col("tiled.coverage") >= coverage).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), "tiled.coverage", "tiled.tiles")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that give away items of the benchmark."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
