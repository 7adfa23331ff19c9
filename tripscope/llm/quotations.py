"""Rebuild conversations from messages that quote what they answer.

Lines that begin with ``>`` are quoted, one level for each mark. Every level's
passage is normalised and hashed, and so is each message's own text; equal
hashes link a quotation to the message that it was taken from. The passage of
the first level is what a message answers, and the levels below it are what that
message quoted, which tells apart messages with the same own text. If the
original is not among the messages, the next level's stands in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.lineage import stored

_MARKS = r"^\s*((?:>\s?)+)"
#: "On Monday, someone wrote:" introduces a quotation and is part of neither text.
_INTRODUCTION = r"^On .*wrote:\s*$"


def normalised_hash(text: Column) -> Column:
    """128 bits of a text's hash, without regard to case and white space; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.left(F.sha2(plain, 256), F.lit(32)))


def split_levels(messages: DataFrame) -> DataFrame:
    """Split every message into ``own`` text and ``quoted``, an array of (level, hash) from the first level on."""

    def parsed(line):
        marks = F.regexp_extract(line, _MARKS, 1)
        level = F.length(F.regexp_replace(marks, r"[^>]", ""))
        return F.struct(level.alias("level"), F.regexp_replace(line, _MARKS, "").alias("text"))

    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: ~F.rlike(x, F.lit(_INTRODUCTION)))
    found = messages.select("message_id", F.transform(lines, parsed).alias("lines"))

    def at(level):
        return F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["text"]), "\n")

    levels = F.array_sort(F.array_distinct(F.transform("lines", lambda x: x["level"])))
    quoted = F.transform(
        F.filter(levels, lambda level: level > 0),
        lambda level: F.struct(level.alias("level"), normalised_hash(at(level)).alias("hash")),
    )
    return found.select("message_id", F.trim(at(F.lit(0))).alias("own"), quoted.alias("quoted"))


def _key(levels: Column, start, length, end: str = "") -> Column:
    """Names ``length`` successive levels; with ``end``, as all that a message and its quotations hold."""
    return F.unhex(F.md5(F.concat(F.array_join(F.slice(levels, start, length), ""), F.lit(end))))


def _originals(split: DataFrame) -> DataFrame:
    """Keys under which each message can be quoted: its own text and the levels that it quotes, down to any depth."""
    levels, n = F.col("levels"), F.size("levels")
    keys = F.transform(F.sequence(F.lit(1), n), lambda length: _key(levels, 1, length))
    own = split.where("message_id is not null").select("message_id", normalised_hash(F.col("own")).alias("hash"), "hashes")
    own = own.where("hash is not null").select("message_id", F.concat(F.array("hash"), "hashes").alias("levels"))
    return own.select("message_id", F.explode(F.concat(keys, F.array(_key(levels, 1, n, "end")))).alias("key"))


def _quotations(split: DataFrame) -> DataFrame:
    """Keys of what each message quotes, with a ``rank`` that is lowest for the best evidence.

    An original fits if its levels and the quoted ones agree as far as both go.
    One that agrees only in part comes after all that fit.
    """
    levels, n = F.col("hashes"), F.size("hashes")

    def ranked(differs, start, length, end=""):
        rank = F.struct(F.lit(differs).alias("differs"), start.alias("level"), (-length).alias("less"))
        return F.struct(rank.alias("rank"), _key(levels, start, length, end).alias("key"))

    def of_length(start, length):
        whole = F.array(ranked(False, start, length))
        return F.when(start + length > n, whole).otherwise(
            F.array(ranked(False, start, length, "end"), ranked(True, start, length))
        )

    def from_level(start):
        return F.flatten(F.transform(F.sequence(F.lit(1), n - start + 1), lambda length: of_length(start, length)))

    quoting = split.where("message_id is not null and size(hashes) > 0")
    found = F.flatten(F.transform(F.sequence(F.lit(1), n), from_level))
    return quoting.select("message_id", F.explode(found).alias("q")).select("message_id", "q.*")


def _latest_originals(quotations: DataFrame, originals: DataFrame) -> DataFrame:
    """Add to each quotation the latest earlier message with its key; those without one are left out.

    All rows are cut into ranges by key and message, so a common text is spread
    over many tasks. Each range takes over the latest message of those before it.
    """
    rows = quotations.withColumn("original", F.lit(None)).unionByName(
        originals.withColumn("original", F.col("message_id")), allowMissingColumns=True
    )
    rows = stored(rows.repartitionByRange("key", "message_id").withColumn("range", F.spark_partition_id()))
    latest = rows.where("original is not null").groupBy("key", "range").agg(F.max("original").alias("latest"))
    # Only a key that goes on in a later range has something to hand over.
    last = rows.groupBy("key").agg(F.min("range").alias("from"), F.max("range").alias("to")).where("from < to")
    ranges = last.select("key", F.explode(F.sequence("from", "to")).alias("range")).join(latest, ["key", "range"], "left")
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("key", "range", F.max("latest").over(before).alias("carried"))
    # A quotation sorts before an original of the same id, as no message answers itself.
    within = Window.partitionBy("key", "range").orderBy("message_id", F.col("original").asc_nulls_first())
    found = rows.withColumn("near", F.max("original").over(within)).where("original is null")
    return (
        found.join(carried, ["key", "range"], "left")
        .select("message_id", "rank", F.coalesce("near", "carried").alias("original"))
        .where("original is not null")
    )


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order messages into conversations and free them of quotations.

    ``messages`` has ``message_id``, which grows with time, and ``text``.
    Returns for every row ``conversation_id`` (the first message), ``depth``
    (0 for the first), ``message_id``, ``parent_id`` (what it answers, or null)
    and ``text`` without quotations. Sorted by the first three, every reply
    follows what it answers.

    Of several earlier messages with the same own text, the original is the one
    whose quotations agree best with the deeper levels, and of those the latest.
    A message never answers a later one. A missing text is empty;
    messages without own text are nobody's original. Rows that share an id are
    one message with several texts; rows without an id stand alone. Other
    columns are ignored.
    """
    hashes = F.filter(F.transform("quoted", lambda q: q["hash"]), lambda x: x.isNotNull())
    split = stored(split_levels(messages)).withColumn("hashes", hashes)
    links = _latest_originals(_quotations(split), _originals(split))
    parents = links.groupBy("message_id").agg(F.min_by("original", F.struct("rank", "original")).alias("parent_id"))
    parents = stored(parents)

    # Each round doubles how far a message sees up its chain of originals.
    chains = parents.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"))
    while True:
        further = chains.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        moved = stored(chains.join(further, "top", "left"))
        chains = moved.select(
            "message_id",
            F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
        )
        if moved.where("next is not null").isEmpty():
            break
    return (
        split.join(parents, "message_id", "left")
        .join(chains, "message_id", "left")
        .select(
            F.coalesce("top", "message_id").alias("conversation_id"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "message_id",
            "parent_id",
            F.col("own").alias("text"),
        )
        .orderBy("conversation_id", "depth", "message_id")
    )
