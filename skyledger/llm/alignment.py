"""Where the tokens of two tokenizers meet over the same text.

Tokens of the byte-level tokenizer end where their bytes do.  The other one says
which characters a token spans.  These spans are coarse cuts: a token that holds
part of a character, or a byte that its vocabulary lacks, spans the whole
character or nothing.  Such tokens are cut again by the bytes that they decode
to.  Where a token of each ends at the same byte, a group of tokens is complete,
and its last two tokens are linked.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.language_model import packed, unpacked
from skyledger.llm.packing import load_tokenizer
from skyledger.sources.sinks import written
from skyledger.sources.tables import read_table

#: Texts are encoded in batches of this many characters, or one text.
BATCH_CHARS = 1 << 17
#: Texts of more characters may hold runs of white space that are too long for ``tiktoken``.
LONG_TEXT = 200_000
#: Links are counted in pieces of this many.
COUNTED_LINKS = 1 << 22

RESULT = "id {}, n_a long, n_b long, n_groups long, groups string, links binary"


class Tokenizers(NamedTuple):
    """A byte-level BPE (a), the same for long texts (long_a), and a
    sentencepiece model (b), with the bytes of every entry, their number, and
    the entry's id as text, followed by what separates it from the next one
    within a group or after it."""

    a: tiktoken.Encoding
    long_a: object
    b: SentencePieceProcessor
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    sizes_a: np.ndarray
    sizes_b: np.ndarray
    names: list[bytes]


@lru_cache(maxsize=1)
def load_tokenizers(byte_bpe: str, pieces: str) -> Tokenizers:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=pieces)
    a.encode_special_tokens = True
    # Vocabularies write each byte as one printable character: its own where it
    # has one in Latin-1, else the next free one from 256 on.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in own} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in own)}
    special = {i for i, t in a.get_added_tokens_decoder().items() if t.special}
    bytes_a = [b"" if i in special else bytes(byte_of[c] for c in a.id_to_token(i)) for i in range(a.get_vocab_size())]
    bytes_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in range(b.get_piece_size())]
    names = [b"%d%b" % (i, after) for n, end in ((len(bytes_a), b"|"), (len(bytes_b), b";")) for i in range(n) for after in (b",", end)]
    sizes = [np.array([len(x) for x in table]) for table in (bytes_a, bytes_b)]
    return Tokenizers(load_tokenizer(byte_bpe), a, b, bytes_a, bytes_b, *sizes, names)


def token_ends(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, from the byte spans of the characters
    that it touches and the number of bytes that it decodes to."""
    start, end = spans.T
    whole = np.ones(len(end), bool)
    whole[:-1] &= start[1:] >= end[:-1]  # the next token doesn't share a character
    whole[1:] &= end[1:] > end[:-1]
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(whole, np.arange(len(end)), -1))
    return np.where(last >= 0, end[last] + total - total[last], total)


def _pairs(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2)


def align(texts: list[str], tools: Tokenizers) -> Iterator[tuple[int, int, int, str, bytes]]:
    """For each text: its tokens by a and by b, its groups, their ids as text
    and its links, packed."""
    given = [t.encode() for t in texts]
    by_a = [tools.a.encode_ordinary(" " + t) if len(t) < LONG_TEXT else tools.long_a.encode(" " + t, add_special_tokens=False).ids for t in texts]
    by_b = tools.b.encode(given, return_type="offset_mapping", num_threads=1)
    for text, ids_a, b in zip(given, by_a, by_b):
        text, ids_b = b" " + text, b["ids"]
        if len(text) == 1 or any(b"".join([table[i] for i in ids]) != text for table, ids in ((tools.bytes_a, ids_a), (tools.bytes_b, ids_b))):
            yield 0, 0, 0, "", b""
            continue
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        ends_a = np.cumsum(tools.sizes_a[ids_a])
        ends_b = token_ends(_pairs(b["offsets"]) + 1, tools.sizes_b[ids_b])
        both = np.zeros((2, len(text) + 1), bool)
        both[0, ends_a] = both[1, ends_b] = True
        last_a, last_b = both[1, ends_a], both[0, ends_b]
        yield (len(ids_a), len(ids_b), int(last_a.sum()), *_groups(ids_a, ids_b, last_a, last_b, tools))


def _groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, tools: Tokenizers) -> tuple[str, bytes]:
    """Groups as text, ``a1,a2|b1;a3|b2,b3``, and the packed links."""
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    b_before = np.append(0, np.flatnonzero(last_b) + 1)
    entries = np.empty(len(a) + len(b), np.int64)
    entries[np.arange(len(a)) + b_before[group_a]] = 2 * a + last_a
    entries[np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[group_b]] = 2 * (len(tools.bytes_a) + b) + last_b
    text = b"".join([tools.names[i] for i in entries.tolist()])[:-1].decode()
    links = np.sort(a[last_a] * len(tools.bytes_b) + b[last_b])
    return text, packed(np.diff(links, prepend=0))


def _links(data: bytes) -> np.ndarray:
    """Packed links as ascending numbers, one for each pair of ids."""
    return np.cumsum(unpacked(data).astype(np.int64)) if data else np.zeros(0, np.int64)


def aligned_texts(docs: DataFrame, byte_bpe: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, the number of tokens by the
    byte-level BPE file ``byte_bpe`` (``n_a``) and by the sentencepiece file
    ``pieces`` (``n_b``), ``n_groups``, the token ids in ``groups``
    (``a1,a2|b1;a3|b2,b3``) and the packed ``links``, one for each group.

    Each text is read with a space before it, and strings of special tokens are
    ordinary text.  A null or empty text has no tokens, nor has one that either
    tokenizer doesn't give back byte for byte.  Repeated rows stay, and an empty
    table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = load_tokenizers(byte_bpe, pieces)
        gc.disable()  # nothing here is cyclic, and millions of spans slow a collection down
        for batch in batches:
            ids, texts = batch.columns
            sizes = np.cumsum([len(t) for t in (x.as_py() or "" for x in texts)]) // BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    found = list(zip(*align([t or "" for t in texts[start:end].to_pylist()], tools)))
                    yield pa.record_batch(
                        [ids[start:end], *(pa.array(x, t) for x, t in zip(found, [pa.int64()] * 3 + [pa.string(), pa.binary()]))],
                        names=["id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(run, RESULT.format(kind))


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each link once, and how often all texts hold it.

    Of two linked tokens one ends with the other, so there are no more links
    than the two vocabularies have bytes, whatever the texts: they fit anywhere.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found, at = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True)
            return found, np.bincount(at, np.concatenate([n for _, n in held]), len(found)).astype(np.int64)

        for batch in batches:
            for data in batch.column(0):
                links = _links(data.as_py())
                held.append((links, np.ones(len(links), np.int64)))
                waiting += len(links)
                if waiting > COUNTED_LINKS:
                    held, waiting = [merged()], 0
        yield pa.record_batch(dict(zip(("link", "n"), merged())))

    counts = aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    links, n = (counts[c].to_numpy() for c in ("link", "n"))
    order = np.argsort(links)
    return links[order], n[order]


def with_link_counts(aligned: DataFrame, links: np.ndarray, counts: np.ndarray, pieces: int) -> DataFrame:
    """``aligned`` with ``n_best``, how many of its links are the most frequent
    one of their b token (``pieces`` tokens in all), and ``count_sum``, the sum
    of its links' counts."""
    most = np.zeros(pieces, np.int64)
    np.maximum.at(most, links % pieces, counts)
    known = aligned.sparkSession.sparkContext.broadcast((links, counts, counts == most[links % pieces]))

    @F.pandas_udf("n_best long, count_sum long")
    def scores(data):
        import pandas as pd

        links, counts, best = known.value
        at = [np.searchsorted(links, _links(d)) for d in data]
        return pd.DataFrame({"n_best": [int(best[x].sum()) for x in at], "count_sum": [int(counts[x].sum()) for x in at]})

    return aligned.withColumn("_s", scores("links")).select(*aligned.columns, "_s.n_best", "_s.count_sum")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = aligned_texts(read_table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    stored = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned_texts")
    scored = with_link_counts(stored, *link_counts(stored), len(load_tokenizers(*files).bytes_b))
    return scored.select(
        F.col("id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
