"""Removal of repeated passages, compared with a search through all windows."""

from collections import Counter
import random
import re

import numpy as np

from skyledger.llm import substrings

SCHEMA = "doc_id long, text string, n_words string, id int"


def brute(rows, size):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    last = float("inf")
    first = {}
    for i, own in words:
        for k in range(len(own) - size + 1):
            window = tuple(own[k:k + size])
            first[window] = min(first.get(window, last), last if i is None else i)
    for i, own in words:
        gone = {k + j for k in range(len(own) - size + 1) if first[tuple(own[k:k + size])] < (last if i is None else i) for j in range(size)}
        yield i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)


def compare(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    size = options.get("size", substrings.WINDOW_WORDS)
    got = substrings.drop_repeated_passages(docs, **options).collect()
    assert Counter(map(tuple, got)) == Counter(brute(rows, size))
    return got


def test_equals_brute_force(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(5, 40))) for _ in range(12)]
    rows = [(i, "\n".join(rng.choice(passages) if rng.random() < 0.5 else " ".join(f"w{rng.randrange(60)}" for _ in range(20)) for _ in range(8)))
            for i in rng.sample(range(-50, 500), 80)]
    assert sum(r.n_removed for r in compare(spark, rows)) > 1000
    compare(spark, rows, size=5, rounds=1)
    compare(spark, rows, size=1, rounds=3)


def test_odd_documents(spark):
    own = " ".join(f"n{i}" for i in range(13))
    got = compare(spark, [
        (1, None), (2, ""), (3, " \t\n"), (4, "x " * 40_000), (5, "x " * 13), (6, "x " * 12), (7, own), (7, own), (8, own.upper()), (8, own),
        (None, own), (None, own), (None, "alone"), (9, "ß ß " * 20), (10, "ß ß " * 20 + own[:-1]),
    ])
    assert {(r.doc_id, r.n_removed) for r in got} >= {(5, 13), (6, 0), (7, 0), (8, 13), (8, 0), (None, 13)}


def test_no_documents(spark):
    compare(spark, [])


def test_equal_passages_get_equal_symbols():
    """Symbols that depend on a passage alone are the same wherever it stands."""
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 4, 30, dtype=np.uint64)
    found = []
    for before, after in ((3, 9), (10, 0), (0, 5)):
        names = np.concatenate([rng.integers(0, 4, before, dtype=np.uint64), passage, rng.integers(0, 4, after, dtype=np.uint64)])
        place = np.arange(len(names))
        s = substrings.Symbols(names, np.zeros(len(names), int), place, place + 1)
        for level in range(3):
            s = substrings.compressed(s, level)
        inside = (s.first >= before) & (s.last <= before + 30)
        found.append([(int(n), int(f) - before) for n, f in zip(s.name[inside], s.first[inside])])
    assert found[0] and found[0] == found[1] == found[2]
