"""Packing tokenised documents into training sequences of one length.

A document fills whole sequences as far as it goes; what is left of it, its
tail, is packed with other tails.  Packing works on the histogram of tail
lengths, so its cost doesn't depend on the number of documents: the longest
tails first, each into the shortest pack.  Tails and packs are handled as runs
(so many tails of this length, so many packs filled this far), and documents
find their place through their rank among the tails of their length.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.sources.sinks import written
from skyledger.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 0
BATCH_BYTES = 8 << 20

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers``
    library.  Its ids come from ``tiktoken``, which merges several times as
    fast; strings of special tokens are ordinary text."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"] for t in stored["added_tokens"]}
    # Vocabularies write each byte as one printable character: its own where it
    # has one in Latin-1, else the next free one from 256 on.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Placed(NamedTuple):
    """Where the tails of one length and of a run of ranks go: tokens start to
    start + length of the tail of rank first_rank + i are in sequence
    first_sequence + i at offset."""

    tail: int
    first_rank: int
    count: int
    start: int
    length: int
    first_sequence: int
    offset: int


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[Placed]:
    """Pack ``histogram`` (tail length: number of tails) into as few sequences
    as its tokens need.

    Once that many packs are open, a tail that doesn't fit the shortest pack is
    cut at that pack's end, and the rest of it takes its turn among shorter
    tails.  So all sequences but the last few are full.
    """
    needed = -(-sum(n * c for n, c in histogram.items()) // capacity)
    tails = [(-n, n, 0, 0, c) for n, c in histogram.items() if c]  # by length: tail, start, first rank, count
    packs: list[tuple[int, int, int]] = []  # filled, first sequence, count
    heapq.heapify(tails)
    placed, opened = [], 0
    while tails:
        size, tail, start, rank, count = heapq.heappop(tails)
        length = -size
        if opened < needed and (not packs or packs[0][0] + length > capacity):
            k = min(count, needed - opened)
            filled, first, free = 0, opened, k
            opened += k
        else:
            filled, first, free = heapq.heappop(packs)
            k = min(count, free)
        part = min(length, capacity - filled)
        placed.append(Placed(tail, rank, k, start, part, first, filled))
        if filled + part < capacity:
            heapq.heappush(packs, (filled + part, first, k))
        if free > k:
            heapq.heappush(packs, (filled, first + k, free - k))
        if part < length:
            heapq.heappush(tails, (part - length, tail, start + part, rank, k))
        if count > k:
            heapq.heappush(tails, (size, tail, start, rank + k, count - k))
    return placed


def _tokenize(path: str, capacity: int, end_id: int, stored: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of each document, and how many tails of its length and how many
        whole sequences this task has seen before it."""
        encode = load_tokenizer(path).encode_ordinary
        task, whole, seen = TaskContext.get().partitionId(), 0, np.zeros(capacity, np.int64)
        for batch in batches:
            ids, tokens, rank, before = [], [], [], []
            for text in batch.column(1):
                own = np.array([*encode(text.as_py() or ""), end_id], stored)
                ids.append(own.tobytes())
                tokens.append(len(own))
                rank.append(seen[len(own) % capacity])
                before.append(whole)
                seen[len(own) % capacity] += 1
                whole += len(own) // capacity
            yield pa.record_batch({
                "id": batch.column(0), "ids": pa.array(ids, pa.binary()), "tokens": pa.array(tokens, pa.int64()),
                "task": pa.array([task] * len(ids), pa.int32()), "rank": pa.array(rank, pa.int64()), "whole": pa.array(before, pa.int64()),
            })
    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
) -> DataFrame:
    """The token sequences of ``docs``, one row per piece of a document:
    its id, ``start`` (the document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    ``tokenizer`` is a byte-level BPE vocabulary file that every executor can
    read.  Each document ends with ``end_id``; a null text is an empty one, so
    it is that id alone.  Rows that repeat an id are documents of their own.
    Every id lies in exactly one piece, and pieces follow each other without
    gaps in a sequence.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    # Two bytes hold an id of most vocabularies.
    stored = "<u2" if max(load_tokenizer(tokenizer).max_token_value, end_id) < 1 << 16 else "<u4"
    tokens = written(
        docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
            _tokenize(tokenizer, capacity, end_id, stored),
            f"id {kind}, ids binary, tokens long, task int, rank long, whole long"),
        "tokens").withColumn("tail", (F.col("tokens") % capacity).cast("int"))

    by_task = tokens.groupBy("tail", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("tail").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.withColumn("rank_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    histogram = {r.tail: r.n for r in by_task.groupBy("tail").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    histogram.pop(0, None)
    plan = shortest_pack_first(histogram, capacity)
    packed = max((p.first_sequence + p.count for p in plan), default=0)

    whole = tokens.groupBy("task").agg(F.sum(F.floor(F.col("tokens") / capacity)).alias("n"))
    # One row per task: numbering them in one place is cheap.
    whole = whole.withColumn("whole_before", F.coalesce(F.sum("n").over(
        Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = tokens.join(ranks.select("tail", "task", "rank_before"), ["tail", "task"]).join(
        whole.select("task", "whole_before"), "task")

    by_tail: dict[int, list[Placed]] = {}
    for p in sorted(plan):
        by_tail.setdefault(p.tail, []).append(p)
    places = spark.sparkContext.broadcast({t: np.array(ps, np.int64) for t, ps in by_tail.items()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            ids_of, *numbers = zip(*rows)
            return pa.record_batch(
                [pa.array(names, id_type), pa.array(ids_of, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)],
                names=["id", "ids", "start", "length", "doc_tokens", "sequence_id", "offset"])

        names, rows, size = [], [], 0
        for batch in batches:
            id_type = batch.schema.field("id").type
            for name, ids, n, rank, first in zip(*(batch.column(i) for i in range(5))):
                name, ids, n, rank, first = name.as_py(), np.frombuffer(ids.as_py(), stored), n.as_py(), rank.as_py(), first.as_py()
                pieces = [(i * capacity, capacity, packed + first + i, 0) for i in range(n // capacity)]
                if n % capacity:
                    own = places.value[n % capacity]
                    own = own[(own[:, 1] <= rank) & (rank < own[:, 1] + own[:, 2])]
                    pieces += [(n - n % capacity + s, k, q + rank - r, o) for _, r, _, s, k, q, o in own.tolist()]
                for start, length, sequence, offset in pieces:
                    names.append(name)
                    rows.append((ids[start:start + length].astype("<u4").tobytes(), start, length, n, sequence, offset))
                size += 4 * n
                if size > BATCH_BYTES:
                    yield out()
                    names, rows, size = [], [], 0
        if rows:
            yield out()

    return ranked.select(
        "id", "ids", "tokens", (F.col("rank") + F.col("rank_before")).alias("rank"), (F.col("whole") + F.col("whole_before")).alias("whole"),
    ).mapInArrow(
        cut, f"id {kind}, ids binary, start long, length long, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a
    checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return piece_digests(pack_documents(read_table(spark, tables_dir, "documents"), tokenizer))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
