"""Group near-duplicate documents with b-bit MinHash.

A document is its set of word shingles. Bands of minima propose links, and the
two low bits of every minimum, packed into a few integers, estimate how similar
two proposed documents are. A second sketch says for each of 1024 buckets of
shingles whether the set holds an odd number. Two sets differ in at least as many
shingles as their sketches differ in bits, which rules out most pairs just below
the threshold and never a link. What passes is confirmed on the full sets.

Within a band's bucket not all pairs are formed, as most would link documents
that are already in one group. First each document is tried against the
bucket's smallest id. Those that stay outside the bucket's largest group are
tried against a few further members, and what is then still outside against
everything in the bucket, so no link between groups is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.components import connected_components
from tripscope.llm.lineage import stored
from tripscope.llm.words import Chunk, chunks, hash_runs, map_texts, mix

N_MINIMA = 256
BAND_ROWS = 6
#: Bands of six find two sets of similarity 0.8 but once in about 350,000 times.
N_BANDS = N_MINIMA // BAND_ROWS
#: Standard deviations that an estimate may lie too low; five lose fewer links than the bands do.
ESTIMATE_MARGIN = 5
#: Two documents with this many shingles in all need no estimate, as the parities tell enough.
SMALL_SETS = 128
_PLANES = [f"bits{i}" for i in range(2 * N_MINIMA // 64)]
N_PARITIES = 1024
_PARITIES = [f"odd{i}" for i in range(N_PARITIES // 64)]
_SEEDS = mix(np.arange(1, N_MINIMA + 1, dtype=np.uint64))


def shingle_sets(chunk: Chunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text: (text, hash), sorted by text.

    A text of fewer words has its whole sequence as its only shingle.
    """
    at, keys = chunk.ngrams(n)
    texts, hashes = [chunk.text[at]], [keys]
    for length in range(1, n):
        short = np.flatnonzero(chunk.n_words == length)
        if len(short):
            runs = hash_runs(chunk.words, length)
            texts.append(short)
            hashes.append(runs[chunk.first[short]])
    text, key = np.concatenate(texts), np.concatenate(hashes)
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (key[1:] != key[:-1])
    return text[new], key[new]


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """Per document: set size, two hashes that name the set, band keys, packed low bits and parities."""

    def work(batch, row, chunk):
        text, keys = shingle_sets(chunk, words)
        sizes = np.bincount(text, minlength=chunk.size)
        filled = np.flatnonzero(sizes)
        minima = np.zeros((N_MINIMA, chunk.size), np.uint32)
        names = np.zeros((2, chunk.size), np.uint64)
        if len(filled):
            starts = np.searchsorted(text, filled)
            low = keys.astype(np.uint32)
            for i, seed in enumerate(_SEEDS):
                hashed = (low ^ np.uint32(seed >> np.uint64(32))) * np.uint32(seed | np.uint64(1))
                minima[i, filled] = np.minimum.reduceat(hashed, starts)
            names[0, filled] = np.add.reduceat(keys, starts)
            names[1, filled] = np.add.reduceat(mix(keys), starts)
        rows = minima[: N_BANDS * BAND_ROWS].astype(np.uint64).reshape(N_BANDS, BAND_ROWS, -1)
        bands = _band_keys(rows)
        offsets = np.append(0, np.cumsum(np.where(sizes > 0, N_BANDS, 0))).astype(np.int32)
        # Hashed again, as the low bits of a minimum come from the same low bits of a shingle under every seed.
        planes, odd = _pack_bits(mix(minima ^ _SEEDS[:, None])), _pack_parities(text, keys, chunk.size)
        return {
            "doc_id": batch.column(0).slice(row, chunk.size),
            "n_shingles": sizes,
            "name0": names[0].view(np.int64),
            "name1": names[1].view(np.int64),
            "bands": pa.ListArray.from_arrays(offsets, bands.T[filled].ravel().view(np.int64)),
            **{name: planes[i] for i, name in enumerate(_PLANES)},
            **{name: odd[:, i] for i, name in enumerate(_PARITIES)},
        }

    kind = documents.schema["doc_id"].dataType.simpleString()
    planes = "".join(f", {name} long" for name in _PLANES + _PARITIES)
    schema = f"doc_id {kind}, n_shingles long, name0 long, name1 long, bands array<long>" + planes
    return map_texts(documents.select("doc_id", "text"), work, schema, lower=True)


def _band_keys(rows: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band (first axis) and text (last axis)."""
    key = np.repeat(np.arange(len(rows), dtype=np.uint64)[:, None], rows.shape[2], 1)
    for i in range(rows.shape[1]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key


def _pack_bits(minima: np.ndarray) -> np.ndarray:
    """The lowest and second-lowest bits of all hashed minima, 64 to an integer; one column per text."""
    planes = [np.packbits(((minima >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8), axis=0) for bit in (0, 1)]
    return np.stack([np.ascontiguousarray(p.T).view(np.int64) for p in planes], 0).transpose(0, 2, 1).reshape(len(_PLANES), -1)


def _pack_parities(text: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """For each text (row) and bucket of shingles, whether the text has an odd number of them, 64 to an integer."""
    bucket = (keys >> np.uint64(32)).astype(np.int64) % N_PARITIES
    counts = np.bincount(text * N_PARITIES + bucket, minlength=size * N_PARITIES)
    return np.packbits((counts & 1).astype(bool).reshape(size, N_PARITIES), axis=1).view(np.int64)


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from equal bit pairs, less the quarter of unequal minima that agree by chance."""
    half = len(_PLANES) // 2
    equal = [
        F.bit_count(
            F.bitwise_not(
                F.col(f"{a}.{_PLANES[i]}").bitwiseXOR(F.col(f"{b}.{_PLANES[i]}")).bitwiseOR(
                    F.col(f"{a}.{_PLANES[half + i]}").bitwiseXOR(F.col(f"{b}.{_PLANES[half + i]}"))
                )
            )
        )
        for i in range(half)
    ]
    return (sum(equal[1:], equal[0]) / N_MINIMA - 0.25) / 0.75


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sketches of two documents allow ``percent`` similarity."""
    differ = [F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))) for name in _PARITIES]
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    agree = 0.25 + 0.75 * percent / 100
    margin = ESTIMATE_MARGIN * math.sqrt(agree * (1 - agree) / N_MINIMA) / 0.75
    return (sum(differ[1:], differ[0]) * (100 + percent) <= sizes * (100 - percent)) & (
        (sizes <= SMALL_SETS) | (estimated_similarity(a, b) >= percent / 100 - margin)
    )


def confirm_links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough.

    Merge joins serve here at any size, as neither pairs nor texts are bounded.
    """
    both = (
        pairs.join(texts.toDF("b", "text_b").hint("merge"), "b")
        .join(texts.toDF("a", "text_a").hint("merge"), "a")
        .select("a", "b", "text_a", "text_b")
    )
    kind = texts.schema["doc_id"].dataType.simpleString()

    def compare(batches):
        for whole in batches:
            row = 0
            # Rows are taken a few at a time, as one text of a pair may repeat in every row.
            while row < len(whole):
                batch = whole.slice(row, 256)
                row += 256
                sides = []
                for name in ("text_a", "text_b"):
                    parts, sizes = [], []
                    for first, chunk in chunks(batch.column(batch.schema.get_field_index(name)), lower=True):
                        text, keys = shingle_sets(chunk, words)
                        parts.append(keys ^ mix((text + first).astype(np.uint64)))
                        sizes.append(np.bincount(text, minlength=chunk.size))
                    sides.append((np.concatenate(parts), np.concatenate(sizes)))
                (keys_a, size_a), (keys_b, size_b) = sides
                _, where, _ = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
                shared = np.bincount(np.repeat(np.arange(len(size_a)), size_a)[where], minlength=len(size_a))
                good = 100 * shared >= percent * (size_a + size_b - shared)
                yield batch.select(["a", "b"]).filter(pa.array(good & (shared > 0)))

    return both.mapInArrow(compare, f"a {kind}, b {kind}")


def _some_members(placed: DataFrame, n: int = 8) -> DataFrame:
    """Up to ``n`` members of each bucket, drawn by hash."""
    drawn = [F.min(F.struct(F.xxhash64("doc_id", F.lit(i)), "doc_id", "label")).alias(f"m{i}") for i in range(n)]
    members = placed.groupBy("band").agg(*drawn)
    return members.select("band", F.explode(F.array_distinct(F.array(*[
        F.struct(f"m{i}.doc_id", f"m{i}.label") for i in range(n)
    ]))).alias("m")).select("band", "m.*")


def _all_members(placed: DataFrame) -> DataFrame:
    return placed.select("band", "doc_id", "label")


def group_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Find groups of documents whose shingle sets share ``percent`` of their union.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that its links reach, itself included) and ``kept`` (whether it
    is that one). A-Z count as a-z. Empty and missing texts link with nothing.
    Rows that share an id are linked through it and judged alike; rows without
    an id are kept and link with nothing. Other columns are ignored.
    """
    found = stored(signatures(documents, words))
    names = ["name0", "name1"]
    sets = stored(found.where("n_shingles > 0").groupBy(*names).agg(F.min("doc_id").alias("first")))
    # Equal sets need no comparison: the smallest id stands for them.
    distinct = found.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "semi").where("n_shingles > 0")
    buckets = distinct.select("doc_id", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(leaders.select("band", "a"), "band"))
    packed = distinct.select("doc_id", "n_shingles", *_PLANES, *_PARITIES)
    # Only texts that share a bucket with another are compared, so they are picked out once.
    shared = members.select("doc_id").distinct().hint("merge")
    texts = stored(documents.select("doc_id", "text").join(shared, "doc_id", "semi"))

    first = members.where("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    first = (
        first.join(packed.alias("x"), F.expr("a = x.doc_id"))
        .join(packed.alias("y"), F.expr("b = y.doc_id"))
        .where(may_link("x", "y", percent))
        .select("a", "b")
    )
    links = stored(confirm_links(stored(first), texts, words, percent))
    groups = connected_components(links)
    for choose in (_some_members, _all_members):
        placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "band", "doc_id", F.coalesce("component", "doc_id").alias("label")
        )
        labels = placed.groupBy("band", "label").count()
        main = labels.groupBy("band").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("n"))
        placed = placed.join(main.where("n > 1"), "band")
        apart = stored(placed.where("label != main").join(packed, "doc_id"))
        if apart.isEmpty():
            break
        others = choose(placed).join(packed, "doc_id")
        pairs = apart.alias("x").join(
            others.alias("y"),
            (F.col("x.band") == F.col("y.band"))
            & (F.col("x.label") != F.col("y.label"))
            & may_link("x", "y", percent),
        )
        pairs = pairs.select(
            F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")
        ).distinct()
        links = stored(links.union(confirm_links(stored(pairs), texts, words, percent)))
        groups = connected_components(links)

    lowest = sets.join(groups, F.col("first") == F.col("node"), "left").select(
        *names, F.coalesce("component", "first").alias("component")
    )
    return found.join(lowest, names, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )
