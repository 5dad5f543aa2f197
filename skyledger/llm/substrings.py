"""Removal of passages that an earlier document has, found by recompression.

Each round of recompression gives a name to every run of one symbol and to
every pair of neighbours, a left one and a right one; a symbol's name alone
decides its side.  The names are hashes of what they stand for, so all tasks
agree on them, and equal passages get equal symbols but at their ends.  After
each round, a name that only one document has rules out every window of words
that holds it.  The few windows that are left are compared by themselves.

Names and windows meet by the range of their hash.  A chunk of texts sends each
of them once, however often it occurs, and gets one bit back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.language_model import packed, unpacked
from skyledger.llm.text import BASE, SPACED, mix, span_hashes, window_hashes, word_spans
from skyledger.session import scratch_dir
from skyledger.sources.sinks import written
from skyledger.sources.tables import read_table

WINDOW_WORDS = 13
#: A window of 13 words holds symbols of three rounds at most, few of the third.
ROUNDS = 2
#: A chunk ends with the text that reaches this many words.
CHUNK_WORDS = 1 << 20
#: Hashes are dealt out in ranges, one for this many words.
RANGE_WORDS = 1 << 23
LEAST_RANGES = 32
#: Byte values of words, with their case.
CASED = np.where(SPACED == 0, 0, np.arange(1, 257)).astype(np.uint64)
#: Further than any word.
FAR = 1 << 40
#: Takes the place of a missing id.
FAR_ID = (1 << 63) - 1

CHUNK = "chunk long, n_words long, ids array<long>, texts array<string>, lengths binary, words binary, numbers binary"
ASKED = "chunk long, part int, hashes binary, checks binary, owners binary"
ANSWERED = "chunk long, part int, n int, yes binary"


class Symbols(NamedTuple):
    """Names in the order of a chunk's texts, the text that each lies in, and
    the first and the last word, and one more, that it depends on."""

    name: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _joined(s: Symbols, start: np.ndarray, end: np.ndarray, names: np.ndarray, needs_left: np.ndarray, needs_right: np.ndarray) -> Symbols:
    """New symbols for the old ones from start to end.  One that would be
    another beside other neighbours depends on these too."""
    text = s.text[start]
    left = np.where(np.append(False, text[1:] == text[:-1]), s.first[start - 1], -FAR)
    right = np.where(np.append(text[1:] == text[:-1], False), s.last[np.minimum(end, len(s.name) - 1)], FAR)
    first, last = s.first[start], s.last[end - 1]
    return Symbols(names, text, np.where(needs_left, np.minimum(first, left), first), np.where(needs_right, np.maximum(last, right), last))


def compressed(s: Symbols, level: int) -> Symbols:
    """One round: names for runs, then for pairs."""
    if not len(s.name):
        return s
    start = np.flatnonzero(np.append(True, (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])))
    end = np.append(start[1:], len(s.name))
    names = s.name[start]
    names = np.where(end - start > 1, mix(names * np.uint64(BASE) + (end - start).astype(np.uint64)), names)
    s = _joined(s, start, end, names, True, True)
    left = (mix(s.name + np.uint64(level)) & np.uint64(1)) == 0
    pair = np.append(left[:-1] & ~left[1:] & (s.text[1:] == s.text[:-1]), False)
    start = np.flatnonzero(~np.append(False, pair[:-1]))
    two, left = pair[start], left[start]
    end = start + 1 + two
    names = np.where(two, mix(s.name[start] * np.uint64(BASE) + mix(s.name[end - 1])), s.name[start])
    return _joined(s, start, end, names, ~two & ~left, ~two & left)


def _spread(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """How many of the ranges hold each position."""
    steps = np.bincount(np.clip(starts, 0, size), minlength=size + 1) - np.bincount(np.clip(ends, 0, size), minlength=size + 1)
    return np.cumsum(steps)[:size]


class Chunk:
    """The words of many texts, and the windows that may still be repeats.

    What it asks about is in ``asked``, ascending, with ``checks`` that tell
    equal hashes of different windows apart, and with ``owners``: of a name,
    whether several texts here have it; of a window, the smallest id.
    """

    def __init__(self, row: dict, size: int):
        self.size, self.lengths = size, unpacked(row["lengths"]).astype(np.int64)
        self.words = unpacked(row["words"])[unpacked(row["numbers"])]
        place, text = np.arange(len(self.words)), np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.symbols = Symbols(self.words, text, place, place + 1)
        #: Windows that lie in one text, by their first word.
        self.open = np.repeat(np.cumsum(self.lengths), self.lengths) - place >= size
        self.ids = row["ids"]

    def compress(self, level: int) -> None:
        """The next round, and its names that lie in open windows."""
        self.symbols = s = compressed(self.symbols, level)
        held, n = np.append(0, np.cumsum(self.open)), len(self.words)
        start, end = np.clip(s.last - self.size, 0, n), np.clip(s.first + 1, 0, n)
        self.at = np.flatnonzero(held[np.maximum(start, end)] > held[start])
        self.asked, first, self.which = np.unique(s.name[self.at], return_index=True, return_inverse=True)
        text = s.text[self.at]
        self.owners = np.zeros(len(self.asked), np.uint64)
        self.owners[self.which[text != text[first][self.which]]] = 1
        self.checks = np.zeros(len(self.asked), np.uint64)

    def close(self, shared: np.ndarray) -> None:
        """Rule out the windows that hold a name of one document."""
        alone = self.at[~shared[self.which]]
        self.open &= _spread(self.symbols.last[alone] - self.size, self.symbols.first[alone] + 1, len(self.words)) == 0

    def compare(self) -> None:
        """The open windows themselves."""
        self.at = np.flatnonzero(self.open)
        sums = np.append(np.uint64(0), np.cumsum(self.words))
        hashes = window_hashes(self.words, self.size)[self.at] if len(self.at) else np.zeros(0, np.uint64)
        checks = (sums[self.at + self.size * (len(self.at) > 0)] - sums[self.at]) >> np.uint64(32)
        self.own = np.repeat(self.ids, self.lengths)[self.at]
        order, new = _groups(hashes, checks, self.own)
        self.asked, self.checks, self.owners = (x[order][new] for x in (hashes, checks, self.own))
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1

    def repeated(self, earlier: np.ndarray) -> np.ndarray:
        """The words of windows that a text of a smaller id has too."""
        starts = self.at[earlier[self.which] | (self.owners[self.which] < self.own)]
        return _spread(starts, starts + self.size, len(self.words)) > 0


def _groups(hashes: np.ndarray, checks: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by hash, check and owner, and where in it a new hash begins."""
    order = np.lexsort((owners, checks, hashes))
    h, c = hashes[order], checks[order]
    return order, np.append(True, (h[1:] != h[:-1]) | (c[1:] != c[:-1]))[:len(order)]


def _replayed(row: dict, size: int, rounds: int, answers: int) -> Chunk:
    """A chunk after the questions that were answered, with the next one."""
    chunk = Chunk(row, size)
    for level in range(rounds):
        chunk.compress(level)
        if level == answers:
            return chunk
        chunk.close(_read(row, level))
    chunk.compare()
    return chunk


def _read(row: dict, question: int) -> np.ndarray:
    """The answers to one question, in the order in which it was asked."""
    parts = sorted((a["part"], a["n"], a["yes"]) for a in row[f"answer_{question}"] or [])
    return np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(yes, np.uint8), count=k).astype(bool) for _, k, yes in parts)])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (id, text) as rows of many texts each."""
    def row() -> pa.RecordBatch:
        names, tokens, n = np.unique(np.concatenate([w for *_, w in held]), return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")  # frequent words get small numbers
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return pa.record_batch({
            "chunk": pa.array([(TaskContext.get().partitionId() << 32) + made], pa.int64()), "n_words": pa.array([len(tokens)], pa.int64()),
            "ids": pa.array([[i for i, *_ in held]], pa.list_(pa.int64())), "texts": pa.array([[t for _, t, _ in held]], pa.list_(pa.string())),
            "lengths": pa.array([packed(np.array([len(w) for *_, w in held]))], pa.binary()),
            "words": pa.array([packed(names[order])], pa.binary()), "numbers": pa.array([packed(rank[tokens])], pa.binary())})

    held, words, made = [], 0, 0
    for batch in batches:
        for i, text in zip(*batch.columns):
            text = text.as_py() or ""
            data = np.frombuffer(text.encode(), np.uint8)
            held.append((i.as_py(), text, span_hashes(CASED[data], *word_spans(data))))
            words += len(held[-1][2]) + 1
            if words >= CHUNK_WORDS:
                yield row()
                held, words, made = [], 0, made + 1
    if held:
        yield row()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Chunks, with ids that order as unsigned numbers, a missing one last."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ids = np.array([FAR_ID if x is None else x for x in row["ids"]], np.int64)
            yield row | {"names": row["ids"], "ids": ids.view(np.uint64) ^ np.uint64(1 << 63)}


def _ask(batches: Iterator[pa.RecordBatch], size: int, rounds: int, answers: int, ranges: int) -> Iterator[pa.RecordBatch]:
    bounds = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)
    for row in _rows(batches):
        c = _replayed(row, size, rounds, answers)
        edges = [0, *np.searchsorted(c.asked, bounds).tolist(), len(c.asked)]
        rows = [(part, slice(a, b)) for part, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        yield pa.record_batch({
            "chunk": pa.array([row["chunk"]] * len(rows), pa.int64()), "part": pa.array([part for part, _ in rows], pa.int32()),
            "hashes": pa.array([packed(np.diff(c.asked[x], prepend=np.uint64(0))) for _, x in rows], pa.binary()),
            "checks": pa.array([packed(c.checks[x]) for _, x in rows], pa.binary()), "owners": pa.array([packed(c.owners[x]) for _, x in rows], pa.binary())})


def _answer(asked: pa.Table, smaller: bool) -> pa.Table:
    """For each hash of a range: do several documents have it, or does one of a
    ``smaller`` id?"""
    hashes = [np.cumsum(unpacked(h.as_py()), dtype=np.uint64) for h in asked["hashes"]]
    checks, owners = (np.concatenate([unpacked(x.as_py()) for x in asked[c]]) for c in ("checks", "owners"))
    order, new = _groups(np.concatenate(hashes), checks, owners)
    start = np.flatnonzero(new)
    sizes = np.diff(np.append(start, len(order)))
    yes = np.empty(len(order), bool)
    if smaller:
        yes[order] = np.repeat(owners[order][start], sizes) < owners[order]
    else:
        yes[order] = np.repeat((sizes > 1) | (owners[order][start] > 0), sizes)
    split = np.split(yes, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({
        "chunk": asked["chunk"], "part": asked["part"], "n": pa.array([len(x) for x in split], pa.int32()),
        "yes": pa.array([np.packbits(x).tobytes() for x in split], pa.binary())})


def _shared_names(asked: pa.Table) -> pa.Table:
    return _answer(asked, smaller=False)


def _earlier_windows(asked: pa.Table) -> pa.Table:
    return _answer(asked, smaller=True)


def _keep(batches: Iterator[pa.RecordBatch], size: int, rounds: int) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        c = _replayed(row, size, rounds, rounds)
        stay = ~c.repeated(_read(row, rounds))
        ends = np.cumsum(c.lengths)
        kept = [b" ".join(compress(text.encode().split(), stay[end - n:end].tolist())).decode() for text, n, end in zip(row["texts"], c.lengths, ends)]
        removed = c.lengths - np.diff(np.append(0, np.cumsum(stay))[np.append(0, ends)])
        yield pa.record_batch({"id": pa.array(row["names"], pa.int64()), "n_words": c.lengths, "n_removed": removed, "text": pa.array(kept, pa.string())})


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS, rounds: int = ROUNDS) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and
    ``text``, the words that stay, joined by one space.

    A word is a run of characters other than white space.  It is removed if it
    lies in ``size`` consecutive words that also stand in a document of a
    smaller id, as that was given.  Ids are whole numbers; a missing id is larger
    than all others, and rows that repeat an id don't remove each other's words.
    A null text has no words, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"text_chunks_{uuid.uuid4().hex}"
    # In buckets, the texts stay where they are when answers are joined to them.
    (docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(_cut, CHUNK).write.bucketBy(buckets, "chunk")
        .option("compression", "zstd").option("path", scratch_dir(spark, "text_chunks")).saveAsTable(name))
    chunks = spark.table(name)
    ranges = max(LEAST_RANGES, (chunks.agg(F.sum("n_words")).first()[0] or 0) // RANGE_WORDS)

    def answered(chunks: DataFrame) -> DataFrame:
        for i, rows in enumerate(answers):
            own = rows.repartition(buckets, "chunk").groupBy("chunk").agg(F.collect_list(F.struct("part", "n", "yes")).alias(f"answer_{i}"))
            chunks = chunks.join(own, "chunk", "left")
        return chunks

    answers: list[DataFrame] = []
    for question in range(rounds + 1):
        ask = partial(_ask, size=size, rounds=rounds, answers=question, ranges=ranges)
        asked = answered(chunks.drop("texts")).mapInArrow(ask, ASKED)
        answer = _earlier_windows if question == rounds else _shared_names
        answers.append(written(asked.groupBy("part").applyInArrow(answer, ANSWERED), "shared_passages"))
    return answered(chunks).mapInArrow(
        partial(_keep, size=size, rounds=rounds), "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the rest."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
