"""Line deduplication over levelled sorted runs.

A store of runs remembers in how many documents each long line occurs and the
largest document id that holds it.  A run is a table of line hashes, bucketed
and sorted by hash, so that runs meet in merge joins without being shuffled
again.  Each batch of documents is anti-joined with the runs: a line that they
already settle is not stored again, every other line goes into a run of the
batch's own.  When a level has gathered enough runs, they are merged into one
run of the next level.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.tables import others
from skyledger.llm.text import WHITE, lower_ascii
from skyledger.session import scratch_dir
from skyledger.sources.sinks import written
from skyledger.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4
#: A level is merged into the next when it has this many runs.
RUNS_PER_LEVEL = 2

KEY = ["a", "b"]


def line_key(line: Column) -> Column:
    """What two lines have in common when they count as the same line."""
    return lower_ascii(F.btrim(line, F.lit(WHITE)))


class LineRuns:
    """The stored runs of one deduplication job, under a new folder."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS):
        self.spark, self.min_docs = spark, min_docs
        self.folder = scratch_dir(spark, "line_runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, run: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
            .option("path", f"{self.folder}/{name}").saveAsTable(name))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)

    def _merged(self, names: list[str]) -> DataFrame:
        """One run of several.  Each holds a line once, so they merge by joins."""
        def merge(left: DataFrame, right: DataFrame) -> DataFrame:
            right = right.select(*KEY, F.col("docs").alias("more"), F.col("last").alias("later"))
            return left.join(right, KEY, "full").select(
                *KEY, (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"), F.greatest("last", "later").alias("last"))
        return reduce(merge, [self.spark.table(n) for n in names])

    def add(self, lines: DataFrame) -> None:
        """Add the lines of documents that no earlier batch held: columns a, b
        (the hash) and doc."""
        own = lines.groupBy(*KEY).agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("last"))
        for name in [n for level in self.levels for n in level]:
            run = self.spark.table(name).where(F.col("docs") >= self.min_docs)
            settled = run.select(*KEY, F.col("last").alias("run_last"))
            own = own.join(settled, [*(own[k] == settled[k] for k in KEY), own["last"] <= settled["run_last"]], "left_anti")
        self._write(own, 0)
        level = 0
        while len(self.levels[level]) >= RUNS_PER_LEVEL:
            names, self.levels[level] = self.levels[level], []
            self._write(self._merged(names), level + 1)
            self._forget(names)
            level += 1

    def repeated(self) -> DataFrame:
        """The lines found in enough documents, and the last one to hold each."""
        names = [n for level in self.levels for n in level]
        path = f"{self.folder}/repeated"
        self._merged(names).where(F.col("docs") >= self.min_docs).select(*KEY, "last").write.parquet(path)
        self._forget(names)
        return self.spark.read.parquet(path)

    def _forget(self, names: list[str]) -> None:
        """Take runs made here out of the catalog; their files stay."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES,
) -> DataFrame:
    """``docs`` with its repeated lines removed from the text column, and with
    the new columns ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at either end and without the case
    of A-Z.  A line of at least ``min_chars`` characters that is found in at
    least ``min_docs`` documents stays only in the document with the largest
    id, there as often as it occurs.  Shorter and rarer lines always stay.  A
    null or empty text is one empty line.  A document without an id keeps all
    its lines and doesn't count for others; rows that repeat an id count as
    one document.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = F.split(text, "\n", -1)
    long_lines = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("copy"), F.posexplode(split).alias("pos", "line"))
        .where(F.char_length("line") >= min_chars)
        .withColumn("key", line_key(F.col("line")))
        .where(F.char_length("key") >= min_chars)
    )
    lines = written(long_lines.select(
        "doc", "copy", "pos", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"),
        F.pmod(F.xxhash64("doc"), F.lit(batches)).cast("int").alias("batch"),
    ), "lines", "batch")

    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("doc", *KEY))
    drops = (
        lines.join(runs.repeated(), KEY)
        .where(F.col("doc") < F.col("last"))
        .groupBy("doc", "copy").agg(F.collect_set("pos").alias("drops"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), F.xxhash64(text).alias("copy"))
    found = rows.join(drops, ["doc", "copy"], "left").withColumn(
        "lines", F.split(F.coalesce(F.col("row").getField(text_col), F.lit("")), "\n", -1))
    kept = F.array_join(F.filter("lines", lambda _, i: ~F.array_contains("drops", i)), "\n")
    return found.select(
        *(F.when(F.col("drops").isNull(), F.col("row")[c]).otherwise(kept).alias(c) if c == text_col else F.col("row")[c].alias(c)
          for c in others(docs, "n_lines", "n_dropped")),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("drops").isNull(), 0).otherwise(F.size("drops")).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to others, and a digest of the rest."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
