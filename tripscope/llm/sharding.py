"""Deal documents into shards of nearly equal bytes, with equal texts always together.

Documents with equal texts form a group that is never cut. Groups lie in order
of their text's hash, which shuffles them, and every shard takes a contiguous
stretch. Only the few groups that fill much of a shard are placed by plan, far
enough from each other that no cut has to make way for them. The smallest capacity that lets so many stretches hold all groups is found by
binary search: a capacity is enough if filling one shard after another does not
need more shards than there are.

The search runs on sums over ranges of hashes, not on single groups. Where
a range could be cut inside, the answer lies between taking it whole and
cutting it anywhere; such ranges are summed again in finer steps until both give
the same capacity. So the driver holds a table of about ``2 ** RANGE_BITS`` ranges,
and some more around the cuts, however many documents there are.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.lineage import stored

#: Bytes that a document takes beside its text.
ROW_BYTES = 8
KEY_BITS = 62
RANGE_BITS = 16
#: A group is placed by plan if it fills more than this part of a shard.
LARGE_PART = 1 / 20
#: Documents of a shard that one task numbers, and that one file holds.
SLOT_ROWS = 2000
FILE_ROWS = 1_000_000


def text_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def text_key(text: Column) -> Column:
    """Place of a text in the order of groups. Texts that share it, equal or not, stay together."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - KEY_BITS)


def _sums(groups: DataFrame, bits: int) -> np.ndarray:
    """Rows of (first key, size, last key), one for each range of keys that begin with the same ``bits`` bits."""
    ranges = groups.groupBy(F.shiftright("key", KEY_BITS - bits).alias("range")).agg(
        F.min("key").alias("key"), F.sum("size").alias("size"), F.max("key").alias("last")
    )
    table = ranges.select("key", "size", "last").toArrow()
    return np.stack([c.to_numpy() for c in table.columns], 1).astype(np.int64).reshape(-1, 3)


def _fill(ends: np.ndarray, whole: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Bytes before the end of each shard, if each takes all that fits; ranges not ``whole`` may be cut anywhere."""
    filled = [0]
    for _ in range(shards):
        limit = filled[-1] + capacity
        at = int(np.searchsorted(ends, limit, "right"))
        if at == len(ends):
            filled.append(int(ends[-1]))
        elif whole[at]:
            filled.append(max(filled[-1], int(ends[at - 1]) if at else 0))
        else:
            filled.append(limit)
    return filled[1:]


def _capacity(ends: np.ndarray, whole: np.ndarray, shards: int) -> int:
    """The smallest capacity with which ``shards`` shards hold everything."""
    low, high = 1, int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, whole, middle, shards)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _even_cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """The range that begins each shard after the first. No shard exceeds ``capacity``, and all come near the mean."""
    ends = np.append(0, ends)
    earliest = [len(ends) - 1]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, "left")))
    cuts = [0]
    for left in range(shards, 1, -1):
        begun = ends[cuts[-1]]
        aim = begun + (ends[-1] - begun) / left
        at = int(np.searchsorted(ends, aim))
        at -= at > 0 and aim - ends[at - 1] < ends[at] - aim
        last = int(np.searchsorted(ends, begun + capacity, "right")) - 1
        cuts.append(min(max(at, earliest[left - 1], cuts[-1]), last))
    return cuts[1:]


def find_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The smallest key of every shard after the first, for stored groups of ``(key, size)``."""
    bits = RANGE_BITS
    ranges = _sums(groups, bits)
    while len(ranges):
        ranges = ranges[np.argsort(ranges[:, 0])]
        ends = np.cumsum(ranges[:, 1])
        single = ranges[:, 2] == ranges[:, 0]
        least, enough = _capacity(ends, single, shards), _capacity(ends, single | True, shards)
        if least == enough:
            keys = np.append(ranges[:, 0], 1 << KEY_BITS)
            return keys[_even_cuts(ends, enough, shards)].tolist()
        # With any capacity between the two, each shard ends between these places.
        first = np.searchsorted(ends, _fill(ends, single | True, least, shards), "right")
        last = np.searchsorted(ends, _fill(ends, single, enough, shards), "left")
        unclear = np.zeros(len(ranges), bool)
        for a, b in zip(first, last):
            unclear[a : b + 1] = True
        unclear &= ~single
        parents = (ranges[unclear, 0] >> (KEY_BITS - bits)).tolist()
        inside = groups.where(F.shiftright("key", KEY_BITS - bits).isin(parents))
        bits = min(KEY_BITS, bits + max(1, RANGE_BITS - math.ceil(math.log2(len(parents)))))
        ranges = np.concatenate([ranges[~unclear], _sums(inside, bits)])
    return [1 << KEY_BITS] * (shards - 1)


def place_large_groups(groups: DataFrame, shards: int) -> DataFrame:
    """New places ``(_large, _place)`` for large groups: each next one goes to the shard least filled by them.

    There are at most ``shards / LARGE_PART``.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.where(F.col("size") > total / shards * LARGE_PART).select("size", "_key").collect()
    filled, members = [0] * shards, [[] for _ in range(shards)]
    for size, key in sorted(large, reverse=True):
        least = filled.index(min(filled))
        filled[least] += size
        members[least].append(key)
    # Small groups fill each shard up to the mean, so the order leaves them room in proportion.
    room = [max(0, total / shards - size) for size in filled]
    rows, begun = [], 0
    for keys, part in zip(members, room):
        start = int(begun / (sum(room) or 1) * ((1 << KEY_BITS) - shards / LARGE_PART))
        rows += [(key, start + i) for i, key in enumerate(keys)]
        begun += part
    return groups.sparkSession.createDataFrame(rows, "_large long, _place long")


def assign_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the document's place in its shard, from 0 without gaps).

    Also adds ``size``, the bytes of the text and ``ROW_BYTES`` more. The largest shard is as
    small as whole groups in hash order allow. Columns of those names are
    replaced. Missing and empty texts form one group. Rows may repeat, and ids be
    missing; with fewer groups than shards, some shards stay empty. Slots follow a
    shuffled order, so copies do not stand side by side, and reruns agree.
    """
    names = [c for c in documents.columns if c not in ("shard", "slot", "size")]
    sized = documents.select(*names, text_size(F.col("text")).alias("size"), text_key(F.col("text")).alias("_key"))
    groups = stored(sized.groupBy("_key").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
    large = F.broadcast(place_large_groups(groups, shards))
    is_large, place = F.col("_key") == F.col("_large"), F.coalesce("_place", "_key")
    cuts = find_cuts(groups.join(large, is_large, "left").select(place.alias("key"), "size"), shards)
    parts = max(1, math.ceil((groups.agg(F.sum("rows")).first()[0] or 0) / shards / SLOT_ROWS))
    order = F.xxhash64(F.col("doc_id").cast("string"), "_key")
    placed = sized.join(large, is_large, "left").select(
        *names,
        "size",
        F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut <= place)).alias("shard"),
        order.alias("_order"),
        F.pmod(order, F.lit(parts)).alias("_part"),
    )
    counts = stored(placed.groupBy("shard", "_part").agg(F.count("*").alias("rows")))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_part").orderBy("_order", "doc_id")
    slot = F.col("_offset") + F.row_number().over(within) - 1
    return placed.join(offsets, ["shard", "_part"]).select(*names, "size", "shard", slot.alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, in files that follow the order of slots."""
    part = F.floor(F.col("slot") / FILE_ROWS)
    files = placed.repartition("shard", part).sortWithinPartitions("shard", "slot")
    files.write.partitionBy("shard").parquet(path)
