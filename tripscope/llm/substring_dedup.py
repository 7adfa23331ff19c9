"""Remove passages that an earlier document already holds.

Each word position begins a suffix of its text. Suffixes that share a prefix go
to one group, and in a group their suffix tree shows what repeats: an internal
node as deep as the shortest passage that counts, with leaves from several
documents. Trees are cut at that depth, since what lies below changes no word's
fate; a node there is a set of equal runs, found by sorting the runs' hashes.
Longer repeats are runs of such nodes, one word apart.

A prefix is as long as it must be: frequent first words are split by their
second word and so on, until a group fits in memory. Documents are handled in
blocks, and a block sends each distinct run once, so a passage that fills a
third of the corpus costs one entry a block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.words import chunks, hash_runs

#: Text in a block, and runs in a prefix group.
BLOCK_BYTES = 8 << 20
GROUP_RUNS = 2_000_000
#: Prefix lengths in words; the last resort is the whole run, which needs no table.
DEPTHS = (1, 2, 4)
N_PREFIXES = 4096
_NO_ID = np.iinfo(np.int64).max


def _prefixes(chunk, at: np.ndarray) -> np.ndarray:
    """For each run, the hashed prefix of every depth."""
    deep = [hash_runs(chunk.words, depth)[at] for depth in DEPTHS]
    return np.stack([(x >> np.uint64(40)) % np.uint64(N_PREFIXES) for x in deep]).astype(np.int64)


def group_prefixes(documents: DataFrame, words: int) -> tuple[np.ndarray, int]:
    """Assign each hashed prefix of each depth to a group, or -1 if it needs a longer one.

    Also returns into how many further groups to deal the runs whose prefixes
    are all too frequent. The table has a fixed size, and groups keep theirs
    however large the corpus is. Prefixes are counted over all texts.
    """
    depths = len(DEPTHS)

    def count(batches):
        total = np.zeros(depths * N_PREFIXES, np.int64)
        for batch in batches:
            for _, chunk in chunks(batch.column(0)):
                at, _ = chunk.ngrams(words)
                if len(at):
                    for i, x in enumerate(_prefixes(chunk, at)):
                        total += np.bincount(x + i * N_PREFIXES, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["prefix", "n"])

    rows = documents.select("text").mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    sizes = np.zeros(depths * N_PREFIXES, np.int64)
    sizes[table["prefix"].to_numpy()] = table["n"].to_numpy()
    sizes = sizes.reshape(depths, N_PREFIXES)
    groups, first = np.full(sizes.shape, -1), 0
    left = 1.0
    for i, n in enumerate(sizes):
        fits = n <= GROUP_RUNS / 4
        # Of the runs with this prefix, at most about this share had shorter prefixes that were all too frequent.
        filled = np.cumsum(np.where(fits, n, 0)) * left / GROUP_RUNS
        groups[i, fits] = first + filled[fits].astype(int)
        first = groups.max() + 1
        left = min(left, n[~fits].sum() / max(n.sum(), 1))
    return groups, max(1, math.ceil(left * sizes[0].sum() / GROUP_RUNS))


def _block_runs(table: pa.Table, words: int, prefixes: bool = False):
    """All runs of a block in order of document id: (text row, first word, hash, prefixes)."""
    rows, starts, hashes, deep = [], [], [], []
    for row, chunk in chunks(table["text"].combine_chunks()):
        at, runs = chunk.ngrams(words)
        rows.append(chunk.text[at] + row)
        starts.append(at - chunk.first[chunk.text[at]])
        hashes.append(runs)
        if prefixes and len(at):
            deep.append(_prefixes(chunk, at))
    empty = np.empty((len(DEPTHS), 0), np.int64)
    return *map(np.concatenate, (rows, starts, hashes)), np.concatenate(deep or [empty], 1)


def _sorted_ids(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    table = table.sort_by([("doc_id", "ascending")])
    return table, pc.fill_null(table["doc_id"].cast(pa.int64()), _NO_ID).to_numpy()


def remove_repeats(documents: DataFrame, words: int = 13) -> DataFrame:
    """Remove each word inside a run of ``words`` words that also begins in a document with a smaller id.

    Runs are judged on the input, not on what is left. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the words kept, joined by one
    space. Ids are integers; a missing id counts as the largest. Missing and
    empty texts come out empty. Rows that share an id keep what only they
    share. Other columns are ignored.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / BLOCK_BYTES))
    groups, n_further = group_prefixes(documents, words)
    first_further = int(groups.max()) + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    blocks = documents.select(block.alias("block"), "doc_id", "text").groupBy("block")

    def send(table: pa.Table) -> pa.Table:
        number = table["block"][0].as_py()
        table, ids = _sorted_ids(table)
        rows, _, runs, prefixes = _block_runs(table, words, prefixes=True)
        runs, first = np.unique(runs, return_index=True)
        group = np.full(len(first), -1)
        for depth, x in enumerate(prefixes):
            group = np.where(group < 0, groups[depth, x[first]], group)
        further = first_further + (runs % np.uint64(n_further)).astype(np.int64)
        group = np.where(group < 0, further, group)
        # Within a group, by document: ids then repeat and pack well.
        order = np.lexsort((first, group))
        runs, owners, group = runs[order], ids[rows[first[order]]], group[order]
        cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
        out = [(int(group[a]), number, runs[a:b].tobytes(), owners[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
        return _table(out, _SENT)

    def compare(table: pa.Table) -> pa.Table:
        """Which blocks hold a run whose smallest id lies in another block."""
        runs = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["runs"]])
        ids = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["ids"]])
        sizes = [len(x.as_py()) // 8 for x in table["runs"]]
        number = np.repeat(table["block"].to_numpy(), sizes)
        order = np.argsort(runs)
        runs, ids, number = runs[order], ids[order], number[order]
        starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
        least = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(runs))))
        late = np.flatnonzero(ids > least)
        late = late[np.argsort(number[late], kind="stable")]
        cuts = np.append(np.flatnonzero(np.diff(number[late], prepend=-1)), len(late))
        return _table([(int(number[late[a]]), runs[late[a:b]].tobytes()) for a, b in zip(cuts, cuts[1:])], _FOUND)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        table, ids = _sorted_ids(table)
        rows, starts, runs, _ = _block_runs(table, words)
        late = np.isin(runs, np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in found["runs"]] or [runs[:0]]))
        # Within the block, the first row that holds a run has its smallest id.
        _, first, which = np.unique(runs, return_index=True, return_inverse=True)
        late |= ids[rows] > ids[rows[first[which]]]
        cuts = np.searchsorted(rows, np.arange(len(ids) + 1))
        out = []
        for i, text in enumerate(table["text"]):
            split = (text.as_py() or "").encode().split()
            gone = np.zeros(len(split) + 1, np.int64)
            begun = starts[cuts[i] : cuts[i + 1]][late[cuts[i] : cuts[i + 1]]]
            gone[begun] += 1
            gone[begun + words] -= 1
            kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
            out.append((len(split), len(split) - len(kept), b" ".join([split[j] for j in kept]).decode()))
        left = _table(out, _LEFT)
        return left.add_column(0, "doc_id", table["doc_id"])

    sent = blocks.applyInArrow(send, "part int, block int, runs binary, ids binary")
    found = sent.groupBy("part").applyInArrow(compare, "block int, runs binary")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return blocks.cogroup(found.groupBy("block")).applyInArrow(
        remove, f"doc_id {kind}, n_words long, n_removed long, text string"
    )


_SENT = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("runs", pa.binary()), ("ids", pa.binary())])
_FOUND = pa.schema([("block", pa.int32()), ("runs", pa.binary())])
_LEFT = pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
