"""Token alignment, compared with one computed byte by byte."""

from collections import Counter, defaultdict
import hashlib
import os

from pyspark.sql import functions as F
import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from skyledger.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "word", "  two\t\nlines\r\n ", "ñandú 😀😀 ① ﬁn", "a<|endoftext|>b <s> </s>", "▁ isn't a space", "\x00", "é", "漢字と仮名",
    "the end of it all " * 3000, "the end of it all " * 3000, "again and again", "again and again",
]


@pytest.fixture(scope="module")
def tokenizers():
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    return a, b


def ends(text, tokenizers):
    """The byte at which each token ends, for both tokenizers, or nothing."""
    a, b = tokenizers
    tables = alignment.load_tokenizers(*FILES)
    found = []
    for ids, table in ((a.encode(" " + text, add_special_tokens=False).ids, tables.bytes_a), (b.encode(text), tables.bytes_b)):
        at, here = 0, {}
        for i in ids:
            at += len(table[i])
            here[at] = i
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return None
        found.append(here)
    return found


def test_alignment_equals_brute_force(spark, tokenizers):
    want, links = {}, Counter()
    for i, text in enumerate(TEXTS):
        both = ends(text, tokenizers) if text else None
        if both is None:
            want[i] = (0, 0, 0, "", [])
            continue
        a, b = both
        common, parts, before = sorted(a.keys() & b.keys()), [], 0
        for cut in common:
            parts.append("|".join(",".join(str(side[e]) for e in range(before + 1, cut + 1) if e in side) for side in both))
            before = cut
        own = [(a[c], b[c]) for c in common]
        links.update(own)
        want[i] = (len(a), len(b), len(common), ";".join(parts), own)
    assert sum(n == 0 for n, *_ in want.values()) == 3 and want[10][0] > 5  # the sign for a space isn't given back
    best = defaultdict(int)
    for (_, b), n in links.items():
        best[b] = max(best[b], n)

    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, id int")
    aligned = alignment.aligned_texts(docs, *FILES)
    got = alignment.with_link_counts(aligned, *alignment.link_counts(aligned), tokenizers[1].get_piece_size())
    rows = {r.id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_best, r.count_sum) for r in got.collect()}
    assert rows == {i: (*w[:4], sum(links[x] == best[x[1]] for x in w[4]), sum(links[x] for x in w[4])) for i, w in want.items()}


def test_tokens_are_those_of_the_vocabulary_file(tokenizers):
    """White space of any length included, which is made up here."""
    tools = alignment.load_tokenizers(*FILES)
    texts = [t for t in TEXTS if t and t[0] != "▁"] + ["a" + " " * 199_000 + "b", "a" + "\n" * 1_200_000 + "b"]
    for text, (n_a, _, _, groups, _) in zip(texts, alignment.align(texts, tools)):
        want = tokenizers[0].encode(" " + text, add_special_tokens=False).ids
        assert n_a == len(want)
        assert [int(i) for g in groups.split(";") for i in g.split("|")[0].split(",")] == want


def test_documents(spark, odd):
    got = alignment.document_alignment(spark, odd)
    assert got.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    empty = {(r.n_a, r.n_links, r.groups_sha256) for r in got.where(F.col("n_groups") == 0).collect()}
    assert empty <= {(0, 0, "")}
    assert got.where(F.col("groups_sha256") == hashlib.sha256(b"").hexdigest()).isEmpty()


def test_bytes_of_entries(tokenizers):
    """Every entry decodes to the bytes that its tokenizer gives it."""
    bytes_a = alignment.load_tokenizers(*FILES).bytes_a
    decoder = decoders.ByteLevel()
    for i in range(0, len(bytes_a) - 1, 97):
        assert bytes_a[i].decode(errors="replace") == decoder.decode([tokenizers[0].id_to_token(i)])


def test_no_documents(spark):
    aligned = alignment.aligned_texts(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert alignment.with_link_counts(aligned, *alignment.link_counts(aligned), 32_000).count() == 0
