"""Whole texts as numpy arrays: words, their hashes and their n-grams.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Operators that need Python on the executors read the
Arrow buffers of a batch through :func:`chunks`, which hands out runs of whole
texts of about ``CHUNK_BYTES``, so that memory stays bounded by one chunk or by
the longest single text. A missing text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWER_LETTERS = _LETTERS.copy()
_LOWER_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64, kept between chunks."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table


class Chunk:
    """Some whole texts: ``data`` holds their bytes, ``bounds`` where each begins and the last ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        self.data = data
        self.bounds = bounds
        self.size = len(bounds) - 1
        self.lower = lower

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        space = SPACE[self.data]
        before = np.empty_like(space)
        after = np.empty_like(space)
        if len(space):
            before[1:] = space[:-1]
            after[:-1] = space[1:]
            filled = self.bounds[:-1] < self.bounds[1:]
            before[self.bounds[:-1][filled]] = True
            after[self.bounds[1:][filled] - 1] = True
        return np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1

    @property
    def start(self) -> np.ndarray:
        """First byte of each word."""
        return self._edges[0]

    @property
    def end(self) -> np.ndarray:
        """Byte after each word."""
        return self._edges[1]

    @cached_property
    def first(self) -> np.ndarray:
        """Number of the first word of each text, and the number of all words."""
        return np.searchsorted(self.start, self.bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text(self) -> np.ndarray:
        """For each word, the number of its text in this chunk."""
        return np.repeat(np.arange(self.size), self.n_words)

    @cached_property
    def _prefix(self) -> np.ndarray:
        letters = (_LOWER_LETTERS if self.lower else _LETTERS)[self.data]
        letters *= _power_table(_MULTIPLIER, len(letters) + 1)[: len(letters)]
        out = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters, out=out[1:])
        return out

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the bytes between ``start`` and ``end``; equal bytes hash alike wherever they stand."""
        sums = self._prefix[end] - self._prefix[start]
        return mix(sums * _power_table(_INVERSE, len(self.data) + 1)[start])

    @cached_property
    def words(self) -> np.ndarray:
        """The hash of each word."""
        return self.hash_spans(self.start, self.end)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every run of ``n`` words of one text."""
        count = len(self.words) - n + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.text[:count] == self.text[n - 1 :])
        return at, hash_runs(self.words, n)[at]

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum a value per byte over each text."""
        total = np.zeros(len(per_byte) + 1, np.float64 if per_byte.dtype.kind == "f" else np.int64)
        np.cumsum(per_byte, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def hash_runs(values: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` consecutive values."""
    count = len(values) - n + 1
    out = values[:count].copy()
    for i in range(1, n):
        out *= np.uint64(_MULTIPLIER)
        out += values[i : i + count]
    return mix(out)


def chunks(texts: pa.Array, lower: bool = False, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, Chunk]]:
    """Cut a column of texts into runs of whole texts; yields the first row of each run with it.

    ``lower`` makes hashes treat A-Z as a-z.
    """
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, Chunk(data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row], lower)
        row = stop


def map_texts(
    documents: DataFrame,
    work: Callable[[pa.RecordBatch, int, Chunk], dict[str, np.ndarray | pa.Array] | None],
    schema: str,
    text: str = "text",
    lower: bool = False,
) -> DataFrame:
    """Run ``work`` over every chunk of texts and return its rows.

    ``work`` gets the batch, the row at which the chunk begins and the chunk,
    and returns columns by name, or None for no rows.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches):
        for batch in batches:
            for row, chunk in chunks(batch.column(batch.schema.get_field_index(text)), lower):
                if out := work(batch, row, chunk):
                    yield pa.RecordBatch.from_arrays([pa.array(out[name]) for name in names], names)

    return documents.mapInArrow(run, schema)
