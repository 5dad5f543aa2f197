"""SimHash fingerprints, linked within a Hamming distance by pigeonring.

Two fingerprints that differ in few bits differ little in some half: at most
half the distance.  They therefore meet under a key made of that half with one
bit changed or none on either side.  Of the fingerprints that meet under a key,
the pigeonring filter keeps pairs that have a chain of consecutive segments
(the last segment is followed by the first) whose differences, added up from
the start of the chain, never exceed their share of the distance.  Only these
get the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.components import components
from skyledger.sources.sinks import written
from skyledger.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 8
#: Larger groups under one key are linked by a spanning tree, not pair by pair.
PAIRWISE_GROUP = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits; one is set if it is set in over half of the shingles' hashes.
    A text without words has the fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
    counts = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def chained(diffs: np.ndarray, max_bits: int) -> np.ndarray:
    """The pigeonring filter on XORed fingerprints: True where some chain of
    segments stays within its budgets all the way round."""
    bits = np.bitwise_count(diffs.view(np.uint8).reshape(-1, SEGMENTS)).astype(np.int64)
    passed = np.ones_like(bits, bool)
    total = np.zeros_like(bits)
    for length in range(1, SEGMENTS + 1):
        total += np.roll(bits, 1 - length, axis=1)
        passed &= total <= length * max_bits // SEGMENTS
    return passed.any(axis=1)


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs are within the distance."""
    diffs = np.ascontiguousarray(a ^ b)
    close = chained(diffs, max_bits)
    close[close] = np.bitwise_count(diffs[close]) <= max_bits
    return close


def _tree(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that hold a group together as all its close pairs would."""
    links = []
    while len(prints) > 1:
        reached, prints = [prints[:1]], prints[1:]
        while reached and len(prints):
            front = reached.pop()
            near = _close(prints, front[0], max_bits)
            links.append((np.full(near.sum(), front[0]), prints[near]))
            reached += [x for x in (front[1:], prints[near]) if len(x)]
            prints = prints[~near]
    return links


def _group_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links among the fingerprints under each key; keys are sorted."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    links = [x for s, n in zip(starts, sizes) if n > PAIRWISE_GROUP for x in _tree(prints[s:s + n], max_bits)] \
        if sizes.max() > PAIRWISE_GROUP else []
    few = np.repeat((sizes > 1) & (sizes <= PAIRWISE_GROUP), sizes)
    keys, prints = keys[few], prints[few]
    for apart in range(1, PAIRWISE_GROUP):
        at = np.flatnonzero(keys[apart:] == keys[:-apart])
        if not len(at):
            break
        a, b = prints[at], prints[at + apart]
        close = _close(a, b, max_bits)
        links.append((a[close], b[close]))
    a, b = (np.concatenate([x[i] for x in links] or [prints[:0]]).view(np.int64) for i in (0, 1))
    return pa.record_batch({"a": a, "b": b})


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``print``) that
    differ in at most ``max_bits`` bits (4 at most): every such pair is linked,
    at once or through others."""
    if not 0 <= max_bits <= 4:
        raise ValueError("keys with one changed bit find distances up to 4")
    changes = F.array(F.lit(0).cast("long"), *(F.lit(1 << i).cast("long") for i in range(32)))
    low = F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("print", 32)
    keyed = (
        prints.select("print", F.explode(changes).alias("change"))
        .select("print", F.explode(F.array(low.bitwiseXOR(F.col("change")), high.bitwiseXOR(F.col("change")) + (1 << 32))).alias("key"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, own = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            own = np.concatenate([own, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on
            if whole:
                yield _group_links(keys[:whole], own[:whole], max_bits)
                keys, own = keys[whole:], own[whole:]
        if len(keys):
            yield _group_links(keys, own, max_bits)

    return keyed.select("key", "print").repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that close fingerprints lead
    to.

    Texts are compared as words without the case of A-Z.  A text of fewer words
    than a shingle is one shingle.  Null texts and texts without words have the
    fingerprint 0 and are linked like any other.  A null id never names a
    component unless no row in it has an id.  Copies share one fingerprint, so
    a large group of them costs no more than one text.
    """
    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    marks = written(docs.select(F.col(id_col).alias("id"), prints_of(text_col).alias("print")), "fingerprints")
    prints = written(marks.groupBy("print").agg(F.min("id").alias("first")), "distinct_fingerprints")
    roots = components(close_links(prints, max_bits))
    linked = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    named = linked.join(linked.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "component_id")
    return marks.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and the groups of near copies."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
