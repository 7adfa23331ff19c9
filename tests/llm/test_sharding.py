"""Shards are as small as whole groups allow, and near equal."""

from __future__ import annotations

import glob
import random
from collections import defaultdict

import pytest

from tripscope.llm import sharding
from tripscope.llm.sharding import assign_shards, find_cuts, write_shards


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least maximum over all ways to cut a list, by dynamic programming."""
    total = [0]
    for size in sizes:
        total.append(total[-1] + size)
    best = total[:]
    for _ in range(shards - 1):
        best = [min(max(best[j], total[i] - total[j]) for j in range(i + 1)) for i in range(len(total))]
    return best[-1]


@pytest.mark.parametrize("range_bits", [2, 5, 16])
def test_capacity_is_the_smallest_possible(spark, monkeypatch, range_bits):
    monkeypatch.setattr(sharding, "RANGE_BITS", range_bits)
    draw = random.Random(range_bits)
    for n, shards in ((1, 3), (40, 2), (150, 7), (200, 24)):
        rows = sorted((draw.getrandbits(62), draw.choice((1, draw.randint(1, 500), draw.randint(1, 9000)))) for _ in range(n))
        cuts = find_cuts(spark.createDataFrame(rows, "key long, size long"), shards)
        filled = [0] * shards
        for key, size in rows:
            filled[sum(cut <= key for cut in cuts)] += size
        assert len(cuts) == shards - 1 and max(filled) == smallest_capacity([s for _, s in rows], shards)


def test_shards_are_even_and_keep_copies_together(spark, tmp_path):
    draw = random.Random(5)
    rows = [(i, "x" * draw.randint(0, 300) + str(i % 900)) for i in range(2000)] + [(i, "copy " * 9) for i in range(2000, 2900)]
    rows = [(*r, "old", 7) for r in [*rows, (None, None), (None, ""), (5, "same"), (5, "same")]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, shard string, size int")
    placed = assign_shards(documents, 6)
    got = placed.collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((r[0] or -1, r[1] or "") for r in rows)
    shards, homes, size = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in got:
        assert r.size == len(r.text or "") + 8
        shards[r.shard].append(r.slot)
        homes[r.text or ""].add(r.shard)
        size[r.shard] += r.size
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert all(len(home) == 1 for home in homes.values())
    # One group holds a tenth of all bytes; the others are small.
    assert len(size) == 6 and max(size.values()) < 1.1 * min(size.values())
    assert sorted(map(tuple, assign_shards(documents, 6).collect()), key=str) == sorted(map(tuple, got), key=str)
    write_shards(placed, f"{tmp_path}/out")
    assert len(glob.glob(f"{tmp_path}/out/shard=*")) == 6
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(rows)


def test_odd_tables(odd_documents, no_documents):
    assert {r.shard for r in assign_shards(odd_documents, 1).collect()} == {0}
    assert assign_shards(odd_documents, 50).count() == odd_documents.count()
    assert assign_shards(no_documents).count() == 0
