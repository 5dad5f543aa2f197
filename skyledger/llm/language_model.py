"""Log-probabilities of texts under a backoff n-gram model, read off a weighted
automaton.

A state of the automaton is an n-gram that a text has just gone through.  It
has an arc for every word that has followed, weighted with the word's
probability there, and a failure arc to the n-gram's longest suffix, weighted
with what is left for all other words.  A text is read once from left to right:
each word follows failure arcs until a state has an arc for it.

Every n-gram of the training texts counts, however rare, so the automaton is as
large as the corpus and never in one place.  Texts are read in chunks.  Each
chunk asks for the counts of its own n-grams, and gets the arcs and failure
weights that it goes through.  An n-gram's counts meet by the range of its
hash; a chunk sends it once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.text import BASE, mix, word_hashes
from skyledger.sources.sinks import written
from skyledger.sources.tables import read_table

ORDER = 3
#: A chunk ends with the text that reaches this many tokens.
CHUNK_TOKENS = 1 << 20
#: Hashes are dealt out in ranges, one for this many tokens.
RANGE_TOKENS = 1 << 20
LEAST_RANGES = 32
#: The token after the last word of every text.
END = np.zeros(1, np.uint64)

ASKED = "chunk long, size int, part int, grams binary, n binary"
ANSWERED = "chunk long, size int, part int, n binary, distinct long, once long, twice long"


def tokens_of(text: str | None) -> np.ndarray:
    """Hashes of the words of a text and of its end."""
    return np.concatenate([word_hashes(text), END])


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: their first bytes, then their second ones,
    and so on, compressed."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _chunks(kind: pa.DataType, texts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Texts (id, held out, text) as rows of many texts each."""
    def row() -> pa.RecordBatch:
        words, tokens, n = np.unique(np.concatenate([t for *_, t in held]), return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")  # frequent words get small numbers
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return pa.record_batch({
            "chunk": pa.array([(TaskContext.get().partitionId() << 32) + made], pa.int64()), "tokens": pa.array([len(tokens)], pa.int64()),
            "training": pa.array([sum(len(t) for _, h, t in held if not h)], pa.int64()),
            "ids": pa.array([[i for i, *_ in held]], pa.list_(kind)), "held_out": pa.array([[h for _, h, _ in held]], pa.list_(pa.bool_())),
            "lengths": pa.array([packed(np.array([len(t) for *_, t in held]))], pa.binary()),
            "words": pa.array([packed(words[order])], pa.binary()), "numbers": pa.array([packed(rank[tokens])], pa.binary()),
        })

    held, size, made = [], 0, 0
    for name, held_out, text in texts:
        held.append((name, held_out, tokens_of(text)))
        size += len(held[-1][2])
        if size >= CHUNK_TOKENS:
            yield row()
            held, size, made = [], 0, made + 1
    if held:
        yield row()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


class Grams:
    """The distinct n-grams of one size in a chunk: ``hashes`` in ascending
    order; of each token at which one ends (``ends``) its place among them
    (``at``); and ``before``, the place of each one's first words among the
    n-grams one word shorter."""

    def __init__(self, tokens: np.ndarray, place: np.ndarray, shorter: Grams | None):
        if shorter is None:
            self.ends, hashes = np.arange(len(tokens)), tokens
        else:
            self.ends = np.flatnonzero(place >= shorter.size)
            # The shorter n-gram that ends one token before.
            self.prefix = shorter.at[np.searchsorted(shorter.ends, self.ends - 1)]
            # Seven bytes tell n-grams apart; an eighth would only take room.
            hashes = mix(shorter.hashes[self.prefix] * np.uint64(BASE) + tokens[self.ends]) & np.uint64(0xFFFFFFFFFFFFFF00)
        self.size = 1 if shorter is None else shorter.size + 1
        self.hashes, self.at = np.unique(hashes, return_inverse=True)
        if shorter is not None:
            self.before = np.empty(len(self.hashes), np.int64)
            self.before[self.at] = self.prefix


def grams_of(row: dict, order: int) -> tuple[np.ndarray, list[Grams]]:
    """The lengths of a chunk's texts and its n-grams of each size."""
    lengths = unpacked(row["lengths"]).astype(np.int64)
    tokens = unpacked(row["words"])[unpacked(row["numbers"])]
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found: list[Grams] = []
    for _ in range(order):
        found.append(Grams(tokens, place, found[-1] if found else None))
    return lengths, found


def _asked(chunk: int, size: int, hashes: np.ndarray, n: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Ascending hashes and what the chunk adds to each, by range."""
    bounds = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)
    edges = [0, *np.searchsorted(hashes, bounds).tolist(), len(hashes)]
    rows = [(part, a, b) for part, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pa.record_batch({
        "chunk": pa.array([chunk] * len(rows), pa.int64()), "size": pa.array([size] * len(rows), pa.int32()),
        "part": pa.array([part for part, *_ in rows], pa.int32()),
        "grams": pa.array([packed(np.diff(hashes[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
        "n": pa.array([packed(n[a:b]) for _, a, b in rows], pa.binary()),
    })


def _answer(asked: pa.Table) -> pa.Table:
    """The totals of one range, for each chunk in the order it asked.  They are
    doubled, and one more for the one chunk that has to speak for an n-gram."""
    hashes = [np.cumsum(unpacked(g.as_py()), dtype=np.uint64) for g in asked["grams"]]
    n = np.concatenate([unpacked(x.as_py()) for x in asked["n"]])
    _, first, at = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    totals = np.bincount(at, n).astype(np.int64)[at]
    speaks = np.zeros(len(n), np.int64)
    speaks[first] = totals[first] > 0
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    split = list(zip(np.split(totals, cuts), np.split(speaks, cuts)))
    return pa.table({
        "chunk": asked["chunk"], "size": asked["size"], "part": asked["part"],
        "n": pa.array([packed(2 * t + s) for t, s in split], pa.binary()),
        "distinct": pa.array([int(s.sum()) for _, s in split], pa.int64()),
        "once": pa.array([int(s[t == 1].sum()) for t, s in split], pa.int64()),
        "twice": pa.array([int(s[t == 2].sum()) for t, s in split], pa.int64()),
    })


def _with_answers(chunks: DataFrame, **answers: DataFrame) -> DataFrame:
    """Chunks with what they were answered, in a column for each question."""
    for name, rows in answers.items():
        own = rows.groupBy("chunk").agg(F.collect_list(F.struct("size", "part", "n")).alias(name))
        chunks = chunks.join(own, "chunk", "left")
    return chunks


def _read(answers: list[dict] | None, size: int) -> np.ndarray:
    """The answers for n-grams of one size, in the order of their hashes."""
    own = sorted((a["part"], a["n"]) for a in answers or [] if a["size"] == size)
    return np.concatenate([np.zeros(0, np.uint64), *(unpacked(n) for _, n in own)]).astype(np.int64)


class Automaton:
    """The part of the automaton that the texts of a chunk go through.

    ``arcs[k]`` has, for each token, the weight (log10) of the arc to it from the
    state of the k tokens before, and ``known[k]`` whether there is one;
    ``failures[k]`` the weight of the failure arc from the state of the last k
    tokens.  All weights that leave a state add up to one."""

    def __init__(self, grams: list[Grams], counts: list[np.ndarray], followers: list[np.ndarray], tokens: int, distinct: int, discounts: list[float]):
        """``counts`` has how often the training texts hold each n-gram,
        ``followers`` how many different words they have after it.  Of a state's
        occurrences, each such word gives a discount to the failure arc."""
        size = len(grams[0].ends)
        self.known = np.zeros((len(grams), size), bool)
        self.arcs, self.failures = np.zeros(self.known.shape), np.zeros(self.known.shape)
        # Words that the training texts lack share what the others leave.
        unknown = discounts[0] * distinct / tokens
        chance = np.where(counts[0] > 0, (counts[0] - discounts[0]) / tokens, unknown)[grams[0].at]
        self.known[0], self.arcs[0] = counts[0][grams[0].at] > 0, np.log10(chance)
        for k, (g, own, state, after, discount) in enumerate(zip(grams[1:], counts[1:], counts, followers, discounts[1:]), 1):
            left = discount * after / np.maximum(state, 1)
            with np.errstate(divide="ignore"):  # states that are never entered
                self.failures[k, grams[k - 1].ends] = np.log10(left)[grams[k - 1].at]
            there = own[g.at] > 0
            ends, prefix = g.ends[there], g.prefix[there]
            # An arc has its own share and the word's part of what fails.
            chance[ends] = np.maximum(own[g.at[there]] - discount, 0) / state[prefix] + left[prefix] * chance[ends]
            self.known[k, ends], self.arcs[k, ends] = True, np.log10(chance[ends])

    def read(self, lengths: np.ndarray) -> np.ndarray:
        """The log10 probability of each text.  All texts are read together, from
        left to right: each carries its state, which is how many of its last
        tokens the automaton remembers."""
        order = np.argsort(-lengths, kind="stable")
        starts, left = (np.cumsum(lengths) - lengths)[order], -lengths[order]
        state, score = np.zeros(len(order), np.int64), np.zeros(len(order))
        for step in range(-left[0] if len(left) else 0):
            n = np.searchsorted(left, -step)  # texts that go on
            at, now = starts[:n] + step, state[:n]
            while (stuck := (now > 0) & ~self.known[now, at]).any():
                score[:n][stuck] += self.failures[now[stuck], at[stuck] - 1]
                now = now - stuck
            score[:n] += self.arcs[now, at]
            state[:n] = np.minimum(now + self.known[now, at], len(self.known) - 1)
        found = np.empty(len(order))
        found[order] = score
        return found


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """One row per row of ``docs``, scored by a model of the rows that aren't
    ``held_out``: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    the model has seen), ``train_tokens``, ``base_score`` (log10 of the
    probability under add-one smoothed word frequencies) and ``score`` (log10
    of the probability under the backoff model).

    A word is a run of characters other than white space, without the case of
    A-Z; every text ends with one more token, so an empty or null text has one.
    All words that the model hasn't seen count as one, as is usual.  Without
    training rows every word is such a word, of probability 1.
    """
    field = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            rows = ((i.as_py(), h.as_py(), t.as_py()) for b in chain([first], batches) for i, h, t in zip(*b.columns))
            yield from _chunks(first.schema.field(0).type, rows)

    chunks = written(docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"chunk long, tokens long, training long, ids array<{field}>, held_out array<boolean>, lengths binary, words binary, numbers binary"), "chunks")
    all_tokens, tokens = (n or 0 for n in chunks.agg(F.sum("tokens"), F.sum("training")).first())
    ranges = max(LEAST_RANGES, all_tokens // RANGE_TOKENS)

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            lengths, grams = grams_of(row, order)
            training = np.repeat(~np.array(row["held_out"], bool), lengths)
            for g in grams:
                yield _asked(row["chunk"], g.size, g.hashes, np.bincount(g.at, training[g.ends], len(g.hashes)), ranges)

    def ask_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            grams = grams_of(row, order)[1]
            for shorter, g in zip(grams, grams[1:]):
                # An n-gram that occurs once has one follower: nobody is asked.
                often = _read(row["counts"], shorter.size) >> 1 > 1
                n = np.bincount(g.before, _read(row["counts"], g.size) & 1, len(often))
                yield _asked(row["chunk"], shorter.size, shorter.hashes[often], n[often], ranges)

    def answered(asked: DataFrame, name: str) -> DataFrame:
        return written(asked.groupBy("size", "part").applyInArrow(_answer, ANSWERED), name)

    texts = chunks.drop("ids")
    counts = answered(texts.mapInArrow(ask_counts, ASKED), "gram_counts")
    followers = answered(_with_answers(texts, counts=counts).mapInArrow(ask_followers, ASKED), "gram_followers")

    totals = {r["size"]: r for r in counts.groupBy("size").agg(*(F.sum(c).alias(c) for c in ("distinct", "once", "twice"))).collect()}
    # Of n occurrences, this much goes to words not seen after the same n-gram.
    discounts = [min(max(r.once / max(r.once + 2 * r.twice, 1), 0.1), 0.9) for _, r in sorted(totals.items())]
    distinct = totals[1].distinct if totals else 0
    per_token = float(np.log10(tokens + distinct + 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(_rows(iter([batch.drop_columns(["ids"])]))):
                lengths, grams = grams_of(row, order)
                n = [_read(row["counts"], g.size) >> 1 for g in grams]
                after = [np.minimum(x, 1) for x in n[:-1]]
                for g, own, x in zip(grams, after, n):
                    own[x > 1] = _read(row["followers"], g.size) >> 1
                score = Automaton(grams, n, after, tokens, distinct, discounts).read(lengths) if tokens else np.zeros(len(lengths))
                known, starts = n[0][grams[0].at], np.cumsum(lengths) - lengths
                yield pa.record_batch({
                    "id": batch.column("ids")[i].values, "held_out": pa.array(row["held_out"], pa.bool_()),
                    "n_tokens": pa.array(lengths), "n_known": pa.array(np.add.reduceat(known > 0, starts, dtype=np.int64)),
                    "base": pa.array(np.add.reduceat(np.log10(known + 1.0), starts) - lengths * per_token),
                    "score": pa.array(score),
                })

    return _with_answers(chunks, counts=counts, followers=followers).mapInArrow(
        read, f"id {field}, held_out boolean, n_tokens long, n_known long, base double, score double",
    ).select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them."""
    return score_texts(read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
