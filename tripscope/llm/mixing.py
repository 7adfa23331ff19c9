"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order and is served words in
proportion to its target. A document's virtual finish time is the number of
words that its source has queued up to its end, divided by the source's target.
Sorting all documents by that time interleaves the sources at their weights;
the budget is spent at time 1, where the mix is cut.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.lineage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source that one task numbers, on average.
QUEUE_ROWS = 1000


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, max_passes: int) -> DataFrame:
    """Words to take from each source: ``(source, source_size, target)``.

    ``sizes`` holds ``source`` and ``source_size``, one row per source. Sources
    in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``max_passes`` times its
    source; what is cut there goes to the others by weight. All sources that
    are not cut then receive the same number of words per unit of weight. With
    the sources sorted by the level at which they are cut, that level is the
    highest that "all before me are cut" gives at any source.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight.cast("double")).withColumn(
        "most", (max_passes * F.col("source_size")).cast("double")
    )
    onwards = Window.orderBy(F.col("most") / F.col("weight"), "rank").rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy(F.col("most") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(onwards))
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return level.select("source", "source_size", target.alias("target"))


def mix_documents(
    documents: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, max_passes: int = 2
) -> DataFrame:
    """Add to every document how many of its words the mix takes, and when.

    Adds ``size`` (words), ``source_size``, ``target`` (of its source),
    ``taken`` (words taken, counting repeated passes; the last document of a
    source may be cut) and ``finish_time`` (virtual time at which its first
    pass ends; above 1, or null for an empty source: not reached). Columns of
    those names are replaced. Rows with a null source form one source; a null
    text has size 0; repeated rows count separately.

    Copies of a row that share an id lie in one range.

    A running sum over a source that holds much of the corpus would be one
    task's work. So each source's shuffled order is cut into ranges of about
    ``QUEUE_ROWS`` documents, whose totals give the ranges' offsets.
    """
    bits = max(0, math.ceil(math.log2(max(documents.count(), 1) / QUEUE_ROWS)))
    names = [c for c in documents.columns if c not in ("size", "source_size", "target", "taken", "finish_time")]
    # With the text, rows without an id spread over the ranges like all others.
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit("mix"), "text")
    # Never null, so that the join below deals out the rows as the window after it needs them.
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    queued = documents.select(
        *names,
        queue.alias("_queue"),
        count_words(F.col("text")).alias("size"),
        order.alias("_order"),
        F.shiftright(order, 64 - bits).alias("_range") if bits else F.lit(0).cast("long").alias("_range"),
    )
    ranges = stored(queued.groupBy("source", "_queue", "_range").agg(F.sum("size").alias("_words")))
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.withColumn("_offset", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    targets = source_targets(sizes, weights, share, max_passes)
    # One row per range, so that the join below adds to each document all that it needs.
    offsets = offsets.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
    placed = queued.join(offsets.select("_queue", "_range", "_offset", "source_size", "target"), ["_queue", "_range"])
    # Row by row, as copies of a row queue one after the other.
    within = Window.partitionBy("_queue", "_range").orderBy("_order", "doc_id", "size")
    start = F.col("_offset") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = placed.withColumn("_start", start)
    served = F.round("target").cast("long")
    passes = [
        F.greatest(F.lit(0), F.least(F.col("size"), served - F.col("_start") - i * F.col("source_size")))
        for i in range(max_passes)
    ]
    return placed.select(
        *names,
        "size",
        "source_size",
        "target",
        sum(passes[1:], passes[0]).cast("long").alias("taken"),
        F.try_divide(F.col("_start") + F.col("size"), F.col("target")).alias("finish_time"),
    )


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per pass over a document, sorted by virtual finish time.

    ``taken`` becomes the words of that pass, and ``finish_time`` its end. Rows
    that the mix does not reach are left out.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    each = mixed.where("taken > 0").withColumn("_pass", F.explode(passes))
    return (
        each.withColumn("taken", F.least(F.col("size"), F.col("taken") - F.col("_pass") * F.col("size")))
        .withColumn("finish_time", F.col("finish_time") + F.col("_pass") * F.col("source_size") / F.col("target"))
        .drop("_pass")
        .orderBy("finish_time")
    )
