"""Deduplication operators against brute force, on small made-up rows that
include nulls, empty and long texts, ties, repeats and clashing column names."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F
import pytest
import xxhash

from skyledger.llm.components import components
from skyledger.llm.exact_dedup import document_copies, exact_duplicates
from skyledger.llm.line_dedup import LineRuns, document_lines, drop_repeated_lines
from skyledger.llm.simhash import chained, close_links, fingerprint, near_document_copies, near_duplicates

WHITE = " \t\n\x0b\x0c\r"
LONG = "a line that is long enough to count as one, number "
SCHEMA = "doc_id long, text string, id string, copy int, row string, n_lines string, print int"

ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "One two three"), (5, "One  two\nthree"), (6, "Onetwothree "), (7, "one two three"),
    (8, "É" * 50), (9, "é" * 50), (10, "x" * 300_000), (11, "word " * 60_000), (12, "\n\n"), (12, "\n\n"), (None, "no id"), (None, None),
] + [(20 + i, f"{LONG}1\nown {i}\n  {LONG.upper()}1 \n{LONG}{i % 3}") for i in range(12)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y", "z", 2) for i, t in rows], SCHEMA)


def squeezed(text):
    return "".join(c for c in text or "" if c not in WHITE)


def test_exact_duplicates(spark):
    got = exact_duplicates(frame(spark, ODD)).collect()
    groups = {}
    for i, text in ODD:
        groups.setdefault(squeezed(text), []).append((-len(text or ""), i is None, i or 0, i))
    want = sorted((str(i), str(min(g)[3]), len(g), hashlib.sha256(squeezed(t).encode()).hexdigest())
                  for i, t in ODD for g in [groups[squeezed(t)]])
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_many_copies_and_single_rows(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "copy").otherwise(F.col("id").cast("string")).alias("text"))
    got = exact_duplicates(docs)
    assert got.where("kept").count() == 30_001
    assert got.where("group_size > 1").agg(F.count("*"), F.min("keep_id"), F.max("keep_id"), F.min("group_size")).first()[:] == (10_000, 0, 0, 10_000)


def by_hand(rows, min_docs=5):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    found = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                found.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(found.get(key(x), ())) < min_docs or max(found[key(x)]) == i]
        out.append((str(i), "\n".join(kept), str(len(lines)), len(lines) - len(kept)))
    return sorted(out)


def test_repeated_lines(spark):
    got = drop_repeated_lines(frame(spark, ODD))
    assert set(got.columns) == {*frame(spark, []).columns, "n_dropped"}
    assert sorted((str(r.doc_id), r.text or "", str(r.n_lines), r.n_dropped) for r in got.collect()) == by_hand(ODD)


def test_lines_of_later_batches_settle_earlier_ones(spark):
    """Whatever the batches, runs hold the same totals as one pass."""
    rng = random.Random(0)
    rows = [(i, rng.randrange(30)) for i in range(200) for _ in range(3)]
    runs = LineRuns(spark, min_docs=10)
    for batch in range(5):
        runs.add(spark.createDataFrame([(line, 0, doc) for doc, line in rows if doc % 5 == batch], "a long, b long, doc long"))
    want = {}
    for doc, line in rows:
        want.setdefault(line, set()).add(doc)
    assert {(r.a, r.last) for r in runs.repeated().collect()} == {(k, max(v)) for k, v in want.items() if len(v) >= 10}


def print_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in [None, "", " \n", "one", "One TWO", "a b c d", "a b c d e", "É x é y z"] + [t for _, t in ODD[-3:]]:
        assert fingerprint(text) == print_by_hand(text)


def linked_by_hand(prints, limit):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if bin(a ^ b).count("1") <= limit and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {frozenset(p for p, g in zip(prints, group) if g == x) for x in group}


@pytest.mark.parametrize("limit", [0, 3, 4])
def test_links_find_every_close_pair(spark, limit):
    """Sparse prints, chains of close ones, and a dense ball around one."""
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(100)}
    for p in list(prints)[:20]:
        for _ in range(3):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                p ^= 1 << b
            prints.add(p)
    prints |= {1 << a | 1 << b for a in range(16) for b in range(a)}
    prints = sorted(prints)
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "print long")
    found = {}
    for r in components(close_links(df, limit)).collect():
        found.setdefault(r.root, set()).add(int(np.int64(r.node).view(np.uint64)))
    assert {frozenset(g) for g in found.values()} == {g for g in linked_by_hand(prints, limit) if len(g) > 1}


def test_pigeonring_filter_keeps_all_close_pairs():
    rng = np.random.default_rng(0)
    diffs = np.array([sum(1 << int(b) for b in rng.choice(64, 4, replace=False)) for _ in range(5000)], np.uint64)
    assert chained(diffs, 4).all()
    assert not chained(np.full(1, 2 ** 64 - 1, np.uint64), 4).any()


def test_near_duplicates_of_odd_rows(spark):
    got = near_duplicates(frame(spark, ODD)).collect()
    prints = sorted({print_by_hand(t) for _, t in ODD if len(t or "") < 10_000} | {fingerprint(t) for _, t in ODD})
    groups = {p: g for g in linked_by_hand(prints, 4) for p in g}
    for r in got:
        ids = [i for i, t in ODD if i is not None and fingerprint(t) in groups[int(r.fingerprint, 16)]]
        assert r.component_id == min(ids, default=None)
    assert len(got) == len(ODD)


@pytest.mark.parametrize("operator", [exact_duplicates, drop_repeated_lines, near_duplicates])
def test_empty_tables(spark, operator):
    assert operator(frame(spark, [])).count() == 0


@pytest.mark.parametrize("job", [document_copies, document_lines, near_document_copies])
def test_jobs_give_a_row_per_document(spark, odd, job):
    assert job(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
