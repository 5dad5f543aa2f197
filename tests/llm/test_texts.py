"""Models, extraction, packing and conversations, on small made-up rows and on
held-out rows of the tables."""

from collections import Counter
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F
import pytest
from tokenizers import Tokenizer

from skyledger.llm import chat, decontamination, extraction, html_blocks, language, language_model, packing, quality

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, score string, id int, ids string, lang string, quality int"
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (5, "1 2 3 !?"), (6, "ß" * 3000), (7, "the end " * 20_000), (7, "the end " * 20_000), (8, "<|endoftext|> x")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "a", 1, "b", "en", 1) for i, t in rows], SCHEMA)


# ---------------------------------------------------------------- decontamination

def brute_tiles(a, b, shortest):
    """Greedy string tiling by comparing every pair of positions."""
    free_a, free_b, covered = [True] * len(a), [True] * len(b), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and free_a[i + n] and free_b[j + n] and a[i + n] == b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return covered
        for k in range(n):
            free_a[i + k] = free_b[j + k] = False
        covered += n


def test_tiles_do_not_overlap_and_cover_like_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        a = [rng.randrange(40) for _ in range(30)]
        b = [rng.randrange(40) for _ in range(10)] + a[15:] + [99] + a[:12] + [rng.randrange(40) for _ in range(5)]
        tiles = decontamination.greedy_tiles(np.array(a, np.uint64), np.array(b, np.uint64), 3)
        assert len({x for i, _, n in tiles for x in range(i, i + n)}) == len({x for _, j, n in tiles for x in range(j, j + n)}) == sum(n for *_, n in tiles)
        assert all(a[i:i + n] == b[j:j + n] for i, j, n in tiles)
        assert sum(n for *_, n in tiles) == brute_tiles(a, b, 3)


def test_leaks(spark):
    words = [f"w{i}" for i in range(40)]
    item = " ".join(words)
    docs = ODD + [(20, f"before, {item.upper()}! after"), (21, " ".join(["x"] * 50 + words[20:] + ["y"] * 9 + words[:20])),
                  (22, " ".join(words[:20])), (23, " ".join(reversed(words)))]
    benchmark = spark.createDataFrame([(0, item), (1, None), (2, "too short"), (0, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, len(r.tiles)) for r in decontamination.leaks(frame(spark, docs), benchmark).collect()}
    assert got == {(20, 0): (1.0, 1), (21, 0): (1.0, 2)}
    assert decontamination.leaks(frame(spark, []), benchmark).count() == 0
    assert decontamination.leaks(frame(spark, docs), benchmark.limit(0)).count() == 0


# ---------------------------------------------------------------- language model

def test_scores_of_the_base_model(spark):
    rows = ODD + [(10 + i, "the cat and the dog and the end") for i in range(5)]
    got = language_model.score_texts(frame(spark, rows), F.col("doc_id") % 3 == 0).collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t in rows if i % 3 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((i, i % 3 == 0, len(tokens(t)), sum(w in counts for w in tokens(t)), total) for i, t in rows)
    assert sorted(tuple(r)[:5] for r in got) == want
    base = {i: sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t)) for i, t in rows}
    assert all(r.base_score == pytest.approx(base[r.doc_id]) and r.score <= 1e-9 for r in got)
    assert language_model.score_texts(frame(spark, []), F.lit(False)).count() == 0
    assert {r.score for r in language_model.score_texts(frame(spark, ODD), F.lit(True)).collect()} == {0.0}


def brute_model(texts, order=3):
    """Probability of a word after others, from counts of all n-grams."""
    counts = Counter(tuple(t[i:i + n]) for t in texts for n in range(1, order + 1) for i in range(len(t) - n + 1))
    followers, tokens = Counter(g[:-1] for g in counts), sum(map(len, texts))

    def discount(n):
        own = Counter(c for g, c in counts.items() if len(g) == n)
        return min(max(own[1] / max(own[1] + 2 * own[2], 1), 0.1), 0.9)
    discounts = [discount(n + 1) for n in range(order)]

    def chance(before, word):
        if not before:
            n = counts[word,]
            return (n - discounts[0] if n else discounts[0] * followers[()]) / tokens
        shorter, n = chance(before[1:], word), counts[before]
        return (max(counts[*before, word] - discounts[len(before)], 0) + discounts[len(before)] * followers[before] * shorter) / n if n else shorter
    return counts, chance


def test_every_ngram_counts(spark, monkeypatch):
    """Scores agree with a model of all n-grams, most of them of rare words,
    whose probabilities add up after every n-gram."""
    rng = random.Random(3)
    phrases = [[f"w{rng.randrange(3000)}" for _ in range(6)] for _ in range(400)]
    rows = [(i, " ".join(w for _ in range(8) for w in rng.choice(phrases))) for i in range(300)] + [(300, None), (301, "new w1 words"), (302, "w1")]
    tokens = {i: [*(t or "").split(), None] for i, t in rows}
    counts, chance = brute_model([t for i, t in tokens.items() if i % 3])
    words = [g[0] for g in counts if len(g) == 1]
    for before in [(), *rng.sample([g for g in counts if len(g) < 3 and g[-1]], 30)]:
        assert sum(chance(before, w) for w in [*words, "unseen"]) == pytest.approx(1)
    monkeypatch.setattr(language_model, "LEAST_RANGES", 3)
    got = {r.doc_id: r.score for r in language_model.score_texts(frame(spark, rows).repartition(4), F.col("doc_id") % 3 == 0).collect()}
    want = {i: sum(math.log10(chance(tuple(t[max(0, k - 2):k]), w)) for k, w in enumerate(t)) for i, t in tokens.items()}
    assert got == pytest.approx(want)


def test_held_out_documents_score_above_the_base_model(spark, sf001):
    r = language_model.document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert r[0] > r[1]


# ---------------------------------------------------------------- classifiers

def test_quality_of_held_out_documents(spark, sf001):
    scored = quality.document_quality(spark, sf001)
    assert scored.count() == scored.where("score between 0 and 1").count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_of_odd_rows(spark):
    model = quality.fit([f"Good words here, number {i}." for i in range(50)] + [f"BAD$$ {i} $$" for i in range(50)], np.repeat([1, 0], 50))
    got = quality.score_quality(frame(spark, ODD), model)
    assert set(got.columns) == {*frame(spark, []).columns, "predicted"}
    assert got.where("score between 0 and 1").count() == len(ODD)
    assert {r.score for r in quality.score_quality(frame(spark, ODD), None).collect()} == {0.5}
    assert quality.train(frame(spark, ODD), spark.createDataFrame([], "doc_id long, quality int")) is None


def test_language_of_held_out_documents(spark, sf001):
    got = language.document_languages(spark, sf001).where("held_out")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    assert got.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_rows(spark):
    model = language.train(spark.createDataFrame([("the end", "en"), ("ßß ßß", "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_language(frame(spark, ODD), model).collect()}
    assert [got[i][0] for i in range(1, 8)] == ["und", "und", "und", got[4][0], "und", "de", "en"]
    assert all(0 <= score <= 1 for _, score in got.values())
    assert {r.lang_pred for r in language.predict_language(frame(spark, ODD), None).collect()} == {"und"}


# ---------------------------------------------------------------- extraction

PAGE = """<!doctype html><head><title>T</title><script>if (a < b) document.write("<p>no</p>")</script></head><body>
<nav><ul><li><a href=/a>Home<li><a href='/b'>News</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Caf&eacute; &amp; bar</h1><p>First   line<br>goes <b>on</b>.<p>Second &lt;p&gt; one.
<aside>Related</aside><form><label>Mail</label><textarea>no</textarea></form><section id=comments><p>First!</p></section></article>
<footer>&copy; us</footer>"""


def test_blocks_of_broken_markup():
    assert [b.text for b in html_blocks.blocks(PAGE)] == [
        "Home", "News", "We use cookies", "Café & bar", "First line goes on.", "Second <p> one.", "Related", "Mail", "First!", "© us"]
    assert html_blocks.blocks(None) == html_blocks.blocks("") == html_blocks.blocks("<p> </p><!-- x") == []
    assert [b.text for b in html_blocks.blocks('a < b <p title="x>y">c <q unclosed="')] == ["a < b", 'c <q unclosed="']
    assert len(html_blocks.blocks("<p>x" * 20_000)) == 20_000


def test_hidden_elements_without_end_tags():
    texts = lambda page: [(b.path, b.text) for b in html_blocks.blocks(page)]
    head = "<html><head lang=en><meta charset=utf-8><title>T</title><script>'<p>no'</script><style>p {}</style>"
    for rest in ("<body><p>Text</body>", "</head><body><p>Text", "<p>Text"):
        assert [t for _, t in texts(head + rest)] == ["Text"] and "head" not in texts(head + rest)[0][0]
    assert [t for _, t in texts('<p>a<svg class="x"/>b<p>c<svg><path d="M0"/><text>no</text></svg>d<header>e</header>')] == ["a b", "c d", "e"]


def test_extraction(spark, sf001):
    pages = [r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").orderBy("page_id").limit(120).collect()]
    labeller = extraction.train(pages[:100])
    for page, found in zip(pages[100:], labeller.label([extraction.features(html_blocks.blocks(p)) for p in pages[100:]])):
        assert found.tolist() == extraction.own_labels(html_blocks.blocks(page)).tolist()
    df = spark.createDataFrame([(1, PAGE, "x"), (2, None, "y"), (3, "", "z")], "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extraction.extract_text(df, labeller).collect()}
    assert got[1][0].startswith("Café & bar\n\nFirst line goes on.\n\nSecond <p> one.") and "cookies" not in got[1][0] and "First!" not in got[1][0]
    assert got[1][1] == len(got[1][0]) and got[2] == got[3] == ("", 0)
    assert extraction.train([None, "", "<p>x"]) is None


def test_gradients_of_the_labeller():
    """Slopes agree with differences of the loss."""
    rng = np.random.default_rng(0)
    lstm = extraction.Lstm(rng)
    x, there = rng.normal(size=(4, 3, extraction.WIDTH)), np.array([[1, 1, 1], [1, 1, 1], [1, 1, 0], [1, 0, 0]], bool)
    pull = rng.normal(size=(4, 3, extraction.STATES)) * there[:, :, None]
    states, steps = lstm.read(x, there)
    slopes = lstm.slopes(pull, steps)
    for at in [(0, 0), (5, 20), (-1, 40), (extraction.WIDTH + 3, 63)]:
        old, losses = lstm.weights[at], []
        for step in (1e-5, -1e-5):
            lstm.weights[at] = old + step
            losses.append((lstm.read(x, there)[0] * pull).sum())
        lstm.weights[at] = old
        assert slopes[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4, abs=1e-7)


# ---------------------------------------------------------------- packing

def test_shortest_pack_first_places_every_token_once():
    rng = random.Random(4)
    for capacity, n in [(16, 300), (64, 50), (1024, 2000), (8, 1)]:
        histogram = Counter(rng.randrange(1, capacity) for _ in range(n))
        tails, packs = Counter(), {}
        for p in packing.shortest_pack_first(histogram, capacity):
            for i in range(p.count):
                tails.update((p.tail, p.first_rank + i, t) for t in range(p.start, p.start + p.length))
                packs.setdefault(p.first_sequence + i, []).append((p.offset, p.length))
        assert tails == Counter((tail, rank, t) for tail, n in histogram.items() for rank in range(n) for t in range(tail))
        assert len(packs) == -(-sum(t * c for t, c in histogram.items()) // capacity)
        for pieces in packs.values():
            pieces.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and pieces[0][0] == 0 and sum(pieces[-1]) <= capacity
    assert packing.shortest_pack_first({}, 8) == []


def test_packed_ids_round_trip(spark, sf001):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    rows = ODD + [(100 + r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 10 = 0").collect()]
    want = Counter((i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 0)) for i, t in rows)
    pieces = packing.pack_documents(frame(spark, rows).repartition(5), TOKENIZER).collect()
    by_doc = {}
    for p in pieces:
        assert p.length * 4 == len(p.ids) and p.offset + p.length <= 1024
        by_doc.setdefault(p.doc_id, []).append(p)
    for i, own in by_doc.items():
        times = sum(n for (d, _), n in want.items() if d == i)
        tokens = next(t for d, t in want if d == i)
        assert sum(p.length for p in own) == times * len(tokens)
        assert all(np.frombuffer(p.ids, "<u4").tolist() == list(tokens[p.start:p.start + p.length]) for p in own)
    assert set(by_doc) == {i for i, _ in rows}
    assert packing.pack_documents(frame(spark, []), TOKENIZER).count() == 0


# ---------------------------------------------------------------- conversations

def test_conversations(spark):
    """Made-up messages: a thread with a branch, a quote of a quote whose
    parent is missing, and odd rows."""
    rows = [
        ("m1", 0, "user", "Hello there\nHow are you?"),
        ("m2", 5, "assistant", "> hello  THERE\n> How are you?\nFine, thanks"),
        ("m3", 9, "user", "> > How are you?\n> Fine, thanks\n\nGood"),
        ("m4", 7200, None, ">Hello there\nI say hello too"),
        ("m5", 7300, "user", "> never seen\n>> Fine, thanks\nLate"),
        ("m6", 7400, "user", None), ("m6", 7400, "user", None), (None, 1, "user", "x"), ("m7", None, "user", "> Hello there\nno time"),
    ]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "message_id string, s long, role string, text string, root string").withColumn(
        "sent_at", F.timestamp_seconds("s"))
    got = {r.message_id: (r.conversation_id, r.position, r.parent_id, r.role, r.content) for r in chat.conversations(df).collect()}
    assert got == {
        "m1": ("m1", 0, None, "user", "Hello there\nHow are you?"), "m2": ("m1", 1, "m1", "assistant", "Fine, thanks"),
        "m3": ("m1", 2, "m2", "user", "Good"), "m4": ("m1", 1, "m1", "user", "I say hello too"), "m5": ("m1", 2, "m2", "user", "Late"),
        "m6": ("m6", 0, None, "user", ""), "m7": ("m7", 0, None, "user", "no time"),
    }
    assert chat.conversations(df.limit(0)).count() == 0


def test_replies_find_their_thread_among_repeated_lines(spark):
    """Made-up messages: other threads repeat the lines of what is answered,
    all at the same hour or the same moment."""
    rows = [
        ("a1", 1, "Hello\nIs the bridge open?\nThanks"), ("b1", 2, "Hello\nWhen does it rain?"),
        ("a2", 3, "> Hello\n> Is the bridge open?\n> Thanks\nYes"), ("b2", 4, "> Hello\n> When does it rain?\nYes"),
        ("c1", 5, "Hello\nNothing else"), ("c2", 6, "Is the bridge open?\nI ask too"), ("c3", 7, "Well\nThanks"),
        ("a3", 8, "> Hello\n> Is the bridge open?\n> Thanks\nNo"), ("a4", 9, "> > Hello\n> > Is the bridge open?\n> > Thanks\n> Yes\nGood"),
    ] + [(f"d{i:03}", 20, "> Nothing else\nSame") for i in range(300)]
    df = spark.createDataFrame([(i, s, "user", t) for i, s, t in rows], "message_id string, s long, role string, text string").withColumn(
        "sent_at", F.timestamp_seconds("s"))
    got = {r.message_id: r.parent_id for r in chat.conversations(df).collect()}
    assert got == {"a1": None, "b1": None, "a2": "a1", "b2": "b1", "c1": None, "c2": None, "c3": None, "a3": "a1", "a4": "a2"} | {
        f"d{i:03}": "c1" for i in range(300)}


def test_long_chains(spark):
    links = spark.range(100).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"))
    assert {(r.id, r.root, r.depth) for r in chat._origins(links).collect()} == {(i, 0, i) for i in range(100)}
