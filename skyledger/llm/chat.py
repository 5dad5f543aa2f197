"""Conversations from messages that quote one another.

Mail and forum messages carry what they answer as quoted lines, one ``>`` for
each level.  What a reply quotes is looked up, by its normalised text, among the
messages written before.  A message that is quoted as a whole is the one
answered, and of several with the same text the one whose own quotes agree with
the reply's deeper ones.  Where only parts are quoted, single lines tell.
Following answers back gives each conversation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.sinks import written

QUOTE = r"^[ \t]*>(?:[ \t]?>)*[ \t]?"
#: How a turn is written for training.
TURN_FORMAT = "<|%s|>\n%s\n<|end|>"


def quote_level(line: Column) -> Column:
    """How many ``>`` a line begins with."""
    return F.char_length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", ""))


def normal_form(line: Column) -> Column:
    """A line without quote marks, case and runs of white space."""
    return F.trim(F.lower(F.regexp_replace(F.regexp_replace(line, QUOTE, ""), r"\s+", " ")))


def _latest_author(keys: DataFrame) -> DataFrame:
    """Each quoted key (``level`` over 0) with ``original``: the last earlier
    message that has it as its own.

    Rows are compared within a range of keys, times and ids.  Only the last
    author of a range is carried over to the key's later ones: however often a
    key occurs, at whatever times, no task gets all of its rows.
    """
    # Several ranges a task, so that those of one key spread evenly.
    ranges = 4 * int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = written(keys.repartitionByRange(ranges, "key", "at", "id").withColumn("range", F.spark_partition_id()), "quotes")
    before = Window.partitionBy("key", "range").orderBy("at", "id", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, -1)
    author = F.when(F.col("level") == 0, F.col("id"))
    within = keys.withColumn("original", F.last(author, ignorenulls=True).over(before)).where("level > 0")
    parts = keys.groupBy("key", "range").agg(F.max(F.when(F.col("level") == 0, F.struct("at", "id"))).getField("id").alias("author"))
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("key", "range", F.last("author", ignorenulls=True).over(earlier).alias("carried"))
    return within.join(carried, ["key", "range"], "left").select(
        "id", "level", "size", F.coalesce("original", "carried").alias("original")).where("original is not null")


def _passages(lines: DataFrame) -> DataFrame:
    """What each message says, and what it quotes, as keys that agree where a
    message is quoted as a whole: one for the text alone (``size`` 1), one with
    the next level of quotes, and so on."""
    levels = lines.withColumn("levels", F.array_sort(F.array_distinct(F.transform("lines", lambda x: x.level))))
    hashed = levels.select("id", "at", F.transform("levels", lambda level: F.struct(
        level.alias("level"), F.xxhash64(F.transform(F.filter("lines", lambda x: x.level == level), lambda x: x.normal)).alias("text"))).alias("said"))

    def keys(level: int) -> Column:
        """Keys of the text at a level and of what is quoted below it."""
        own = F.transform(F.filter("said", lambda x: x.level >= level), lambda x: F.struct((x.level - level).alias("level"), x.text.alias("text")))
        there = F.exists("said", lambda x: x.level == level)
        return F.when(there, F.transform(own, lambda _, i: F.struct(
            F.lit(level).alias("level"), (i + 1).alias("size"), F.xxhash64(F.slice(own, F.lit(1), i + 1)).alias("key"))))

    none = F.array().cast("array<struct<level: int, size: int, key: bigint>>")
    return hashed.select("id", "at", F.explode(F.concat(F.coalesce(keys(0), none), F.coalesce(keys(1), none))).alias("k")).select("id", "at", "k.*")


def answers(messages: DataFrame) -> DataFrame:
    """Which message (``parent``) each reply (``id``) answers.  Messages quoted
    as a whole come first, those that agree with most levels of quotes before
    others; then lines quoted once, and deeper ones where those lead nowhere."""
    lines = messages.select("id", "at", F.filter(
        F.transform(F.split("text", "\n", -1), lambda raw: F.struct(quote_level(raw).alias("level"), normal_form(raw).alias("normal"))),
        lambda x: x.normal != "").alias("lines"))
    single = lines.select("id", "at", F.explode("lines").alias("x")).select(
        "id", "at", "x.level", F.char_length("x.normal").alias("size"), F.xxhash64("x.normal").alias("key"))
    votes = _latest_author(single).groupBy("id", "level", "original").agg(F.sum("size").alias("size")).withColumn("whole", F.lit(False))
    votes = votes.unionByName(_latest_author(_passages(lines)).withColumn("whole", F.lit(True)))
    return votes.groupBy("id").agg(F.max_by("original", F.struct("whole", -F.col("level"), "size", "original")).alias("parent"))


def _origins(links: DataFrame) -> DataFrame:
    """The first message that answers lead back to (``root``) and how many
    answers away it is (``depth``).  Each round doubles the way gone by the
    messages that haven't arrived; the others rest."""
    found = links.where("parent is null").select("id", F.col("id").alias("root"), F.lit(0).alias("depth"))
    going = links.where("parent is not null").select("id", F.col("parent").alias("at"), F.lit(1).alias("depth"))
    while not going.isEmpty():
        onward = found.withColumn("arrived", F.lit(True)).unionByName(
            going.withColumnRenamed("at", "root").withColumn("arrived", F.lit(False))
        ).select(F.col("id").alias("at"), "root", F.col("depth").alias("more"), "arrived")
        moved = written(going.join(onward, "at").select(
            "id", F.col("root").alias("at"), (F.col("depth") + F.col("more")).alias("depth"), "arrived"), "answers")
        found = found.unionByName(moved.where("arrived").select("id", F.col("at").alias("root"), "depth"))
        going = moved.where("not arrived").drop("arrived")
    return found


def conversations(messages: DataFrame, id_col: str = "message_id", time_col: str = "sent_at", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per message: ``conversation_id`` (the id of its first message),
    ``position`` (answers between that and this one), the message's id,
    ``parent_id``, ``role``, ``content`` without quoted lines, and ``turn``, the
    content as a line of training text.  Ordered by position and id, the rows of
    a conversation follow the replies.

    A message whose quotes match nothing earlier, or that has none, begins a
    conversation.  So does one without a time.  Messages without an id are left
    out, as nothing can refer to them; of messages that repeat an id the first
    counts.  Null texts have an empty content, null roles are ``user``.
    """
    fields = {"at": F.col(time_col).cast("timestamp"), "role": F.coalesce(F.col(role_col), F.lit("user")), "text": F.coalesce(F.col(text_col), F.lit(""))}
    distinct = written(
        messages.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
        .agg(F.min(F.struct(*(c.alias(n) for n, c in fields.items()))).alias("m")).select("id", "m.*"), "messages")
    links = distinct.select("id").join(answers(distinct.where("at is not null")), "id", "left")
    links = written(links, "links")
    content = F.btrim(F.array_join(F.filter(F.split("text", "\n", -1), lambda line: quote_level(line) == 0), "\n"), F.lit(" \t\r\n"))
    parts = reduce(lambda df, other: df.join(other, "id"), [distinct.select("id", "role", content.alias("content")), links, _origins(links)])
    return parts.select(
        F.col("root").alias("conversation_id"), F.col("depth").alias("position"), F.col("id").alias(id_col), F.col("parent").alias("parent_id"),
        "role", "content", F.format_string(TURN_FORMAT, "role", "content").alias("turn"))
