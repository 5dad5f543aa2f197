"""Main-text extraction with a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM reads a vector of
the elements around each block and of its words, and says for every block, in
view of all others, whether it belongs to the article.

It learns from pages that say themselves where their article is: from markup
such as ``<article>``.  Parts that many pages lack, such as reader comments or
notices, are added to those pages, and the markup is hidden now and then, so
that the labeller also learns to go by a block's words and neighbours.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.descent import Adam, sigmoid
from skyledger.llm.html_blocks import Block, blocks
from skyledger.llm.text import LETTERS, span_hashes, word_spans
from skyledger.sources.tables import read_table

#: Names of elements, and words of their classes and ids, that hold an article
#: and that hold something else.
ARTICLE = frozenset("article main".split())
OTHER = frozenset("""ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments consent cookie
    disclaimer footer form header login menu modal nav navbar navigation newsletter notice popup promo related reply
    share sidebar signup social sponsor sponsored subscribe toolbar widget""".split())

#: The labeller is fitted on at most this many pages.
SAMPLE_PAGES = 200
PATH_WIDTH, WORD_WIDTH, STATES = 48, 16, 16
WIDTH = PATH_WIDTH + 2 + WORD_WIDTH + 3
EPOCHS = 40
BATCH_PAGES = 256


@lru_cache(maxsize=1 << 14)
def _name_vector(name: str) -> np.ndarray:
    return np.random.default_rng(zlib.crc32(name.encode())).choice([-1.0, 0.0, 0.0, 1.0], PATH_WIDTH)


@lru_cache(maxsize=1 << 14)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    names = np.sum([_name_vector(n) for n in {*path}] or [np.zeros(PATH_WIDTH)], axis=0)
    return np.append(names, [3.0 * bool(ARTICLE & {*path}), 3.0 * bool(OTHER & {*path})])


def _word_vectors(texts: list[str]) -> np.ndarray:
    """How the words of each text fall into buckets by their hashes."""
    joined = "\n".join(texts).encode()
    data = np.frombuffer(joined, np.uint8)
    starts, ends = word_spans(data, LETTERS)
    bucket = (span_hashes(LETTERS[data], starts, ends) % np.uint64(WORD_WIDTH)).astype(np.int64)
    text = np.searchsorted(np.flatnonzero(data == 10), starts)
    counts = np.bincount(text * WORD_WIDTH + bucket, minlength=len(texts) * WORD_WIDTH).reshape(-1, WORD_WIDTH)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def features(page: list[Block]) -> np.ndarray:
    """One row per block."""
    if not page:
        return np.zeros((0, WIDTH))
    paths = np.stack([_path_vector(b.path) for b in page])
    rest = [[np.log1p(len(b.text)) / 5, b.linked, b.text[-1] in ".!?:;\"'"] for b in page]
    return np.hstack([paths, _word_vectors([b.text for b in page]), rest])


class Lstm:
    """One direction of the labeller."""

    def __init__(self, rng: np.random.Generator):
        self.weights = rng.normal(0, (WIDTH + STATES) ** -0.5, (WIDTH + STATES + 1, 4 * STATES))
        self.weights[-1] = np.repeat([0.0, 1.0, 0.0, 0.0], STATES)

    def read(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states for x (blocks, pages, features).  Where a page has no
        block, its state stays as it is."""
        h = c = np.zeros((x.shape[1], STATES))
        ones, outputs, steps = np.ones((x.shape[1], 1)), [], []
        for row, on in zip(x, there[:, :, None]):
            inputs = np.hstack([row, h, ones])
            gates = inputs @ self.weights
            i, f, o = (sigmoid(gates[:, k * STATES:(k + 1) * STATES]) for k in range(3))
            g = np.tanh(gates[:, 3 * STATES:])
            new = f * c + i * g
            steps.append((inputs, i, f, o, g, c, np.tanh(new), on))
            h, c = np.where(on, o * np.tanh(new), h), np.where(on, new, c)
            outputs.append(h)
        return np.stack(outputs), steps

    def slopes(self, back: np.ndarray, steps: list) -> np.ndarray:
        """The gradient of the weights, given that of the hidden states."""
        total, dh, dc = np.zeros_like(self.weights), np.zeros(back.shape[1:]), np.zeros(back.shape[1:])
        for out, (inputs, i, f, o, g, c, squashed, on) in zip(back[::-1], steps[::-1]):
            dh = dh + out
            own = dh * on
            inner = dc * on + own * o * (1 - squashed ** 2)
            gates = np.hstack([inner * g * i * (1 - i), inner * c * f * (1 - f), own * squashed * o * (1 - o), inner * i * (1 - g ** 2)])
            total += inputs.T @ gates
            dh = dh * ~on + (gates @ self.weights.T)[:, WIDTH:WIDTH + STATES]
            dc = dc * ~on + inner * f
        return total


class Labeller:
    """Reads a page's blocks in both directions."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.onward, self.backward = Lstm(rng), Lstm(rng)
        self.out = rng.normal(0, 0.2, 2 * STATES + 1)

    def _padded(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), WIDTH))
        there = np.zeros(x.shape[:2], bool)
        for i, page in enumerate(pages):
            x[:len(page), i], there[:len(page), i] = page, True
        return x, there

    def _states(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list, list]:
        on, on_steps = self.onward.read(x, there)
        back, back_steps = self.backward.read(x[::-1], there[::-1])
        return np.concatenate([on, back[::-1], np.ones((*x.shape[:2], 1))], axis=2), on_steps, back_steps

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For every page, which of its blocks belong to the article."""
        labels: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        for first in range(0, len(order), BATCH_PAGES):
            chosen = order[first:first + BATCH_PAGES]
            x, there = self._padded([pages[i] for i in chosen])
            found = self._states(x, there)[0] @ self.out > 0
            for k, i in enumerate(chosen):
                labels[i] = found[:len(pages[i]), k]
        return labels

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> None:
        rng = np.random.default_rng(1)
        descent = Adam([self.onward.weights, self.backward.weights, self.out], rate=0.01)
        for _ in range(EPOCHS):
            for chosen in np.array_split(rng.permutation(len(pages)), max(1, len(pages) // 32)):
                x, there = self._padded([pages[i] for i in chosen])
                y = np.zeros(there.shape)
                for k, i in enumerate(chosen):
                    y[:len(labels[i]), k] = labels[i]
                states, on_steps, back_steps = self._states(x, there)
                error = (sigmoid(states @ self.out) - y) * there / there.sum()
                back = error[:, :, None] * self.out
                descent.step([
                    self.onward.slopes(back[:, :, :STATES], on_steps),
                    self.backward.slopes(back[::-1, :, STATES:2 * STATES], back_steps),
                    np.tensordot(error, states, 2),
                ])


def own_labels(page: list[Block]) -> np.ndarray | None:
    """What a page's own markup says of its blocks; None if it marks no article."""
    inside = np.array([bool(ARTICLE & {*b.path}) for b in page])
    return inside & ~np.array([bool(OTHER & {*b.path}) for b in page]) if inside.any() else None


def _varied(page: list[Block], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A page with blocks of further kinds added, or with its article's markup
    taken for that of a plain division."""
    page, labels = list(page), list(labels)
    article = next(b.path for b, inside in zip(page, labels) if inside)
    others = sorted(OTHER)
    for _ in range(rng.integers(1, 4)):
        at, kind = int(rng.integers(len(page) + 1)), others[rng.integers(len(others))]
        around = article[:-1] if rng.random() < 0.5 else article[:2]
        for _ in range(rng.integers(1, 4)):
            text = page[rng.integers(len(page))]
            path = (*around, *(("div", kind, "p") if rng.random() < 0.5 else (kind,)))
            page.insert(at, Block(path, text.text, text.linked))
            labels.insert(at, False)
    if rng.random() < 0.3:
        page = [b._replace(path=tuple("div" if n in ARTICLE else n for n in b.path)) for b in page]
    return page, np.array(labels)


def train(pages: list[str | None]) -> Labeller | None:
    """Fit a labeller on pages that mark their article; None if none does."""
    rng, known = np.random.default_rng(0), []
    for page in map(blocks, pages):
        labels = own_labels(page) if page else None
        if labels is not None and labels.any():
            known += [(page, labels), _varied(page, labels, rng), _varied(page, labels, rng)]
    if not known:
        return None
    labeller = Labeller()
    labeller.fit([features(p) for p, _ in known], [y for _, y in known])
    return labeller


def extract_text(pages: DataFrame, labeller: Labeller | None, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article's blocks joined by an empty line,
    and ``n_chars``, its length.

    Character references are decoded, and white space within a block is one
    space.  A null or empty page has an empty text.  Without a labeller, blocks
    of every kind count as the article.  New columns replace columns of the
    same name.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        found = [blocks(h) for h in htmls]
        labels = shared.value.label([features(b) for b in found]) if shared.value else [np.ones(len(b), bool) for b in found]
        return pd.Series(["\n\n".join(b.text for b, main in zip(page, own) if main) for page, own in zip(found, labels)], dtype=object)

    return pages.withColumn("text", extract(html_col)).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    # Ids first: of the pages themselves only the sample leaves the executors.
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").toPandas()
    labeller = train(sample.drop_duplicates("page_id").sort_values("page_id").html.tolist())
    return extract_text(pages.select("page_id", "url", "html"), labeller).select("page_id", "url", "text", "n_chars")
