"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X.  From a start vector v, the
method multiplies by X and by its transpose in turn and makes each product
orthogonal to all earlier ones.  This gives a small bidiagonal matrix with the
singular values of X; its own decomposition turns the vectors v into the
principal components.

Vectors as long as the data never leave the tasks.  Each is X times a short
vector, which is kept in its place, so that one pass over the stored rows does
both products of a step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.sinks import written
from skyledger.sources.tables import read_table

COMPONENTS = 16
#: Entries are whole numbers of this many parts of one, counted from OFFSET.
STEPS, OFFSET = 64, 1_000_000
#: Rows of a stored block.
BLOCK_ROWS = 1 << 13
#: Singular values below this share of the largest can't be told from zero.
TINY = 1e-7
#: A component is found when its residual is below this share of the largest
#: singular value.
RESIDUAL = 1e-14


def whole_entries(vector: Column) -> Column:
    """Entries as whole numbers; null for an empty vector and for one with an
    entry that is null or not finite."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + F.lit(OFFSET).cast("long")))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as blocks of bytes, which are read much faster than lists."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = _rows(batch.column(0).slice(start, BLOCK_ROWS))
            short = rows.astype(np.int32)
            wide = bool((short != rows).any())
            yield pa.record_batch({
                "n": pa.array([len(rows)], pa.int64()), "wide": pa.array([wide]), "data": pa.array([(rows if wide else short).tobytes()], pa.binary())})


class Vectors:
    """The distinct vectors that components are fitted to."""

    def __init__(self, vectors: DataFrame):
        """``vectors`` has one column of lists of whole numbers, all of one length."""
        self.blocks = written(vectors.distinct().mapInArrow(_blocks, "n long, wide boolean, data binary"), "vector_blocks")
        self.n = self.blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        self.sums = sums = self.summed(lambda x: x.sum(axis=0), "long")
        #: The sum of all squared distances from the mean.
        self.energy = self.summed(lambda x, n=self.n: np.array([(centred(x, n, sums) ** 2).sum()])).sum()

    def summed(self, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """The sum over all blocks of a short array made from each."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for n, wide, data in zip(*(c.to_pylist() for c in batch.columns)):
                    own = of_block(np.frombuffer(data, np.int64 if wide else np.int32).reshape(n, -1).astype(np.int64))
                    total = own if total is None else total + own
            if total is not None:
                yield pa.record_batch({"i": np.arange(len(total)), "x": total})

        rows = self.blocks.mapInArrow(add, f"i long, x {kind}").groupBy("i").agg(F.sum("x").alias("x")).toArrow()
        return rows["x"].to_numpy()[np.argsort(rows["i"].to_numpy())]


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Exact differences from the mean, rounded once."""
    return (x * n - sums) / n


def _free(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What of a vector lies outside an orthonormal basis.  The second pass
    removes what rounding left in the first."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def principal_components(vectors: Vectors, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The first unit eigenvectors of the vectors' covariance, as columns, and
    their eigenvalues, falling.  Directions without variance are left out."""
    n, sums, size = vectors.n, vectors.sums, len(vectors.sums)
    if not size:
        return np.zeros((0, 0)), np.zeros(0)

    def both_products(short: np.ndarray) -> np.ndarray:
        """X'(X short) in one pass over the data."""
        def of_block(x: np.ndarray) -> np.ndarray:
            rows = centred(x, n, sums)
            return rows.T @ (rows @ short)
        return vectors.summed(of_block)

    energy = vectors.energy
    rng = np.random.default_rng(0)
    # Columns: right vectors; left vectors as X times these; X' times the left vectors.
    right, left, back = (np.zeros((size, 0)) for _ in range(3))
    small = np.zeros((size, size))
    v, link = rng.standard_normal(size), 0.0
    v /= np.linalg.norm(v)
    for k in range(size):
        right = np.column_stack([right, v])
        short = v - link * left[:, -1] if k else v
        product = both_products(short)
        for _ in range(2):  # against all earlier left vectors
            shares = left.T @ product
            short, product = short - left @ shares, product - back @ shares
        norm = np.sqrt(max(short @ product, 0.0))
        if norm <= TINY * np.sqrt(energy):  # X sends v to what is known, or to nothing
            norm, short, product = 0.0, np.zeros(size), np.zeros(size)
        else:
            short, product = short / norm, product / norm
        left, back = np.column_stack([left, short]), np.column_stack([back, product])
        small[k, k] = norm
        rest = _free(product - norm * v, right)
        link = np.linalg.norm(rest)
        if link <= TINY * np.sqrt(energy):
            # The space is closed: go on outside it, where equal values may hide.
            link, rest = 0.0, _free(rng.standard_normal(size), right)
        found, values, turn = np.linalg.svd(small[:k + 1, :k + 1])
        top = values[:most]
        hidden = energy - (values ** 2).sum()
        if k + 1 == size or hidden <= 1e-12 * energy and not link or (
                len(top) == most and hidden < top[-1] ** 2 and (link * np.abs(found[-1, :most]) <= RESIDUAL * values[0]).all()):
            break
        small[k, k + 1] = link
        v = rest / np.linalg.norm(rest)
    kept = top > TINY * values[0]
    return (right @ turn.T)[:, :most][:, kept], top[kept] ** 2 / n


def whitened_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """One row per row of ``table`` and principal component (``most`` at most):
    the id, ``component`` (from 1), ``n`` (the distinct vectors that the
    components come from), ``deviation`` (the squared length of n times the
    vector less the sum of all, exact; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity).

    Entries are taken as whole 64ths.  Rows without a vector, or with an entry
    that is null or not finite, have no result.  Equal vectors count once in the
    components, so copies don't turn them, and every row has its own result.
    Vectors must be of one length.  Without variance, as for an empty table or
    one vector, there are no components and so no rows.
    """
    spark, kind = table.sparkSession, table.schema[id_col].dataType.simpleString()
    rows = table.select(F.col(id_col).alias("id"), whole_entries(F.col(vector_col)).alias("x")).where("x is not null")
    vectors = Vectors(rows.select("x"))
    n, sums = vectors.n, vectors.sums
    components, variances = principal_components(vectors, most)
    scale, size = components / np.sqrt(variances), len(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        z = centred(x, n, sums) @ scale
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

    explained, error = variances * n / (vectors.energy or 1), 0.0
    if size:
        found = vectors.summed(moments) / n
        error = float(np.abs(found[size:].reshape(size, size) - np.outer(found[:size], found[:size]) - np.eye(size)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not size or not batch.num_rows:
                continue
            x = _rows(batch.column(1))
            apart = x * n - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            each = np.repeat(np.arange(len(x)), size)
            yield pa.record_batch({
                "id": batch.column(0).take(pa.array(each)), "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), n), "deviation": pa.array((apart * apart).sum(axis=1)[each], mask=~fits[each]),
                "whitened": (apart / n @ scale).ravel(), "explained": np.tile(explained, len(x)), "identity_error": np.full(len(each), error),
            })

    return rows.mapInArrow(
        run, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    ).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their first principal components, at unit variance."""
    return whitened_vectors(read_table(spark, tables_dir, "embeddings"))
