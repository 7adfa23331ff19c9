"""Find runs in which a text repeats the same words over and over.

A run of period ``q`` is a stretch in which words ``q`` apart are equal. Its
first position and the one ``q`` later begin suffixes with a common prefix (LCP) as
long as the run less ``q``. The suffixes of a text are united in order of
decreasing common prefix, as in Kruskal's algorithm, and each class keeps its
positions in order. Two positions that become neighbours in a class, no further
apart than their common prefix is long, lie in a run whose period is their
distance: with a shorter period, a position between them would have joined the class
earlier. Of the pairs that a run gives, the one that can't move a word to the left
marks its start.

Only texts in which some words follow each other twice take part, so ordinary
prose costs little more than reading it. A text is one task's work, whatever its
length; its memory is that of its suffixes.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.words import Chunk, map_texts, mix


def _prefix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the sorted rank of the words that follow each position, up to so many."""
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max(initial=0) < len(words) - 1:
        half = 1 << (len(ranks) - 1)
        pairs = (ranks[-1].astype(np.int64) + 1) * (len(words) + 1)
        pairs[:-half] += ranks[-1][half:] + 1
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    return ranks


def _neighbouring_suffixes(words: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes next to each other in sorted order, and their common prefixes of at least ``shortest``, longest first."""
    ranks = _prefix_ranks(words)
    order = np.argsort(ranks[-1])
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        inside = np.flatnonzero(np.maximum(a, b) + common + (1 << k) <= len(words))
        at = common[inside]
        equal = ranks[k][a[inside] + at] == ranks[k][b[inside] + at]
        common[inside[equal]] += 1 << k
    chosen = np.flatnonzero(common >= shortest)
    chosen = chosen[np.argsort(-common[chosen], kind="stable")]
    return a[chosen], b[chosen], common[chosen]


def runs_of(words: np.ndarray, min_words: int) -> np.ndarray:
    """Rows of (start, length, period), sorted by start and period: all runs of at least ``min_words`` words.

    A run holds its period at least twice, and no word beside it continues it.
    """
    found: list[tuple[int, int, int]] = []
    classes: dict[int, list[int]] = {}
    for a, b, common in zip(*(x.tolist() for x in _neighbouring_suffixes(words, (min_words + 1) // 2))):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        if len(large) == 1:
            classes[large[0]] = large
        before = -1
        for x, after in zip(small, [*small[1:], len(words)]):
            at = bisect_left(large, x)
            # Neighbours in the united class: no other position of the smaller one lies between.
            if at and before < large[at - 1] and x - large[at - 1] <= common:
                found.append((large[at - 1], x, common))
            if at < len(large) and large[at] < after and large[at] - x <= common:
                found.append((x, large[at], common))
            before = x
        for x in small:
            insort(large, x)
            classes[x] = large
    first, second, common = np.array(found, np.int64).reshape(-1, 3).T
    period = second - first
    starts = (first == 0) | (words[first - 1] != words[second - 1])
    runs = np.stack([first, common + period, period], 1)[starts & (common + period >= min_words)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _chunk_runs(chunk: Chunk, min_words: int) -> np.ndarray:
    """The runs of all texts of a chunk, with starts counted over the whole chunk."""
    # Words of different texts are told apart, so nothing repeats across texts.
    words = mix(chunk.words ^ mix(chunk.text.astype(np.uint64) + np.uint64(1)))
    at, next_words = chunk.ngrams((min_words + 1) // 2)
    keys = np.sort(next_words ^ mix(chunk.text[at].astype(np.uint64) + np.uint64(1)))
    repeated = np.isin(next_words ^ mix(chunk.text[at].astype(np.uint64) + np.uint64(1)), keys[1:][keys[1:] == keys[:-1]])
    texts = np.zeros(chunk.size, bool)
    texts[chunk.text[at[repeated]]] = True
    chosen = np.flatnonzero(texts[chunk.text])
    if not len(chosen):
        return np.empty((0, 3), np.int64)
    runs = runs_of(words[chosen], min_words)
    runs[:, 0] = chosen[runs[:, 0]]
    return runs


def find_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Find every run of at least ``min_words`` words that repeats its first words twice or more.

    Returns for every row ``doc_id``, ``n_words``, ``runs`` (an array of
    ``start``, ``length`` and ``period`` in words, by start, then period; each
    with its smallest period and as long as it can be) and ``text``, the words that
    are in no run or among the first ``period`` of every run around them, joined by
    one space. Missing and empty texts have no runs and an empty ``text``. Rows are
    judged alone, so ids may repeat or be missing. Other columns are ignored.
    """

    def work(batch: pa.RecordBatch, row: int, chunk: Chunk) -> dict:
        runs = _chunk_runs(chunk, min_words)
        start, length, period = runs.T
        change = np.zeros(len(chunk.words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        dropped = np.cumsum(change)[:-1] > 0
        bounds = np.searchsorted(start, chunk.first).astype(np.int32)
        texts = []
        for i in range(chunk.size):
            split = chunk.data[chunk.bounds[i] : chunk.bounds[i + 1]].tobytes().split()
            if bounds[i] < bounds[i + 1]:
                kept = np.flatnonzero(~dropped[chunk.first[i] : chunk.first[i + 1]])
                split = [split[j] for j in kept.tolist()]
            texts.append(b" ".join(split).decode())
        in_text = start - chunk.first[np.repeat(np.arange(chunk.size), np.diff(bounds))]
        lists = {"start": in_text, "length": length, "period": period}
        return {
            "doc_id": batch.column(0).slice(row, chunk.size),
            "n_words": chunk.n_words,
            **{name: pa.ListArray.from_arrays(bounds, values) for name, values in lists.items()},
            "text": pa.array(texts, pa.string()),
        }

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, start array<long>, length array<long>, period array<long>, text string"
    found = map_texts(documents.select("doc_id", "text"), work, schema)
    return found.select("doc_id", "n_words", F.arrays_zip("start", "length", "period").alias("runs"), "text")
