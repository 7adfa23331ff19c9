"""Keep or reject documents by plain text measures and a likelihood-ratio rule.

The rule compares two multinomials over hashed character trigrams: one counted
on trusted documents, one on the whole corpus. A document's score is the mean
log ratio over its trigrams, so long and short texts compare; a document is
rejected when the score lies below a fixed threshold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.words import SPACE, Chunk, map_texts, mix

N_BUCKETS = 1 << 16
#: Mean log ratio from which a document counts as like the trusted ones.
MIN_SCORE = -0.02

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def text_measures(chunk: Chunk) -> dict[str, np.ndarray]:
    """Exact counts per text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words inside three-word windows that occur at least
    twice in the text.
    """
    data = chunk.data
    return {
        "n_words": chunk.n_words,
        "word_chars": chunk.sums(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": chunk.sums(SYMBOLS[data]),
        "n_dup_lines": _repeated_lines(chunk),
        "n_repeat_words": _repeated_words(chunk, 3),
    }


def _repeated_lines(chunk: Chunk) -> np.ndarray:
    breaks = np.flatnonzero(chunk.data == 0x0A)
    start = np.union1d(chunk.bounds[:-1], breaks + 1)
    end = np.append(start[1:], len(chunk.data))
    # A line ends before its line feed, unless its text ends first.
    end = end - np.isin(end - 1, breaks)
    filled = np.searchsorted(chunk.start, start) < np.searchsorted(chunk.start, end)
    start, end = start[filled], end[filled]
    text = np.searchsorted(chunk.bounds, start, "right") - 1
    keys = chunk.hash_spans(start, end) ^ mix(text.astype(np.uint64))
    _, distinct = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=chunk.size) - np.bincount(text[distinct], minlength=chunk.size)


def _repeated_words(chunk: Chunk, n: int) -> np.ndarray:
    at, keys = chunk.ngrams(n)
    if not len(at):
        return np.zeros(chunk.size, np.int64)
    keys ^= mix(chunk.text[at].astype(np.uint64))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    twice = np.append(same, False) | np.append(False, same)
    covered = np.zeros(len(chunk.words), bool)
    for i in range(n):
        covered[at[order[twice]] + i] = True
    return np.bincount(chunk.text[covered], minlength=chunk.size)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that begins at each byte but the last two."""
    b = data.astype(np.uint32)
    return (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)


def _inside(chunk: Chunk) -> np.ndarray:
    """Whether a trigram that begins at a byte ends in the same text."""
    keep = np.ones(max(len(chunk.data) - 2, 0), bool)
    for back in (1, 2):
        cut = chunk.bounds[1:-1] - back
        keep[cut[(cut >= 0) & (cut < len(keep))]] = False
    return keep


def trigram_counts(documents: DataFrame) -> np.ndarray:
    """How often each hashed trigram occurs in all texts.

    Every task sums its texts into one fixed-size vector, and Spark adds the
    vectors, so the driver receives ``N_BUCKETS`` numbers for any corpus.
    """

    def count(batches):
        import pyarrow as pa

        from tripscope.llm.words import chunks

        total = np.zeros(N_BUCKETS, np.int64)
        for batch in batches:
            for _, chunk in chunks(batch.column(0)):
                if len(chunk.data) > 2:
                    total += np.bincount(_trigrams(chunk.data)[_inside(chunk)], minlength=N_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    out = np.zeros(N_BUCKETS, np.int64)
    out[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return out


def log_ratios(trusted: DataFrame, corpus: DataFrame) -> np.ndarray:
    """Log ratio of each hashed trigram's smoothed share in trusted texts and in the corpus."""
    target, raw = (trigram_counts(x).astype(float) for x in (trusted, corpus))
    share = (raw + 1) / (raw.sum() + N_BUCKETS)
    # A trigram unseen in either is no evidence: the corpus share is the prior of the trusted one.
    weight = 100.0
    return np.log((target + weight * share) / (target.sum() + weight)) - np.log(share)


def score_documents(
    documents: DataFrame,
    ratios: np.ndarray,
    min_score: float = MIN_SCORE,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Measure and judge every document.

    Returns ``doc_id``, the counts of :func:`text_measures`, ``base_failed``
    (too short or too repetitive), ``score`` and ``kept``. A missing or empty
    text has zero counts, score 0 and fails the length rule. Repeated rows are
    judged one by one; other columns are ignored.
    """
    ratios = ratios.astype(np.float32)

    def work(batch, row, chunk):
        measures = text_measures(chunk)
        per_byte = np.zeros(len(chunk.data), np.float64)
        if len(per_byte) > 2:
            per_byte[:-2] = np.where(_inside(chunk), ratios[_trigrams(chunk.data)], 0)
        count = np.maximum(np.diff(chunk.bounds) - 2, 1)
        failed = (measures["n_words"] < min_words) | (
            100 * measures["n_repeat_words"] > max_repeat_percent * measures["n_words"]
        )
        score = chunk.sums(per_byte) / count
        return {
            "doc_id": batch.column(0).slice(row, chunk.size),
            **measures,
            "base_failed": failed,
            "score": score,
            "kept": ~failed & (score >= min_score),
        }

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, score double, kept boolean"
    )
    return map_texts(documents.select("doc_id", "text"), work, schema)
