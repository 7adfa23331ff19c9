"""Find documents that hold benchmark items, word for word or paraphrased.

Benchmark items and passages of documents are TF-IDF vectors over hashed words.
The items are taken in blocks, and a singular value decomposition of each block
gives a latent space that holds its items in full, however many blocks there
are. Passages close to an item there are candidates, and the longest common
subsequence of their words decides. A looser match also counts if it holds the
item's answer.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.vectors import sum_over_tasks
from tripscope.llm.words import Chunk, chunks, map_texts

N_TERMS = 1 << 15
#: Items that share a latent space; it needs no more dimensions than it has items.
BLOCK_ITEMS = 128
#: Passages are this many steps of as many words, one step apart.
STEP_WORDS = 16
PASSAGE_STEPS = 3
#: Items that every task holds at a time. A longer benchmark takes several passes.
ITEMS_AT_ONCE = 2_048


def _terms(chunk: Chunk) -> np.ndarray:
    return (chunk.words >> np.uint64(24)).astype(np.int64) % N_TERMS


def term_weights(documents: DataFrame) -> np.ndarray:
    """Inverse frequency of each hashed word over all documents."""

    def count(batches):
        total = np.zeros(N_TERMS, np.int64)
        for batch in batches:
            for _, chunk in chunks(batch.column(0)):
                total += np.bincount(_terms(chunk), minlength=N_TERMS)
        return total

    total = sum_over_tasks(documents.select("text"), count, N_TERMS)
    return np.log1p(total.sum() / (total + 1)).astype(np.float32)


class LatentBlock:
    """A latent space of some items, given as the hashed words of each, with the items' vectors in it."""

    def __init__(self, items: list[np.ndarray], numbers: np.ndarray, weights: np.ndarray):
        self.numbers = numbers
        used, column = np.unique(np.concatenate(items), return_inverse=True)
        row = np.repeat(np.arange(len(items)), [len(x) for x in items])
        counts = np.zeros((len(items), len(used)), np.float32)
        np.add.at(counts, (row, column), 1)
        vectors = counts * weights[used]
        self.lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        directions = np.linalg.svd(vectors / self.lengths[:, None], full_matrices=False)[2]
        self.vectors = vectors @ directions.T
        # Only words of the items have a direction; all others share the first, empty row.
        self.row_of = np.zeros(N_TERMS + 1, np.int32)
        self.row_of[used] = np.arange(1, len(used) + 1)
        self.table = np.vstack([np.zeros((1, len(directions)), np.float32), directions.T * weights[used, None]])

    def passages(self, steps: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Vectors of all passages, from the hashed words of each step and the step's text."""
        rows = self.row_of[steps]
        vectors = np.zeros((len(steps), self.table.shape[1]), np.float32)
        for i in range(STEP_WORDS):
            vectors += self.table.take(rows[:, i], 0)
        return _over_steps(vectors, text)


def latent_blocks(items: list[np.ndarray], weights: np.ndarray) -> list[LatentBlock]:
    """Latent spaces for all items that have words; items of similar size share one."""
    filled = [i for i in np.argsort([len(x) for x in items], kind="stable") if len(items[i])]
    blocks = [np.array(filled[i : i + BLOCK_ITEMS]) for i in range(0, len(filled), BLOCK_ITEMS)]
    return [LatentBlock([items[i] for i in block], block, weights) for block in blocks]


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    at: dict = {}
    for i, x in enumerate(a):
        at[x] = at.get(x, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for x in b:
        if hit := at.get(x, 0) & row:
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _over_steps(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Sum the values of each step and of those after it that belong to its passage."""
    whole = values.copy()
    for ahead in range(1, PASSAGE_STEPS):
        same = text[ahead:] == text[:-ahead]
        whole[:-ahead] += values[ahead:] * same.reshape(-1, *[1] * (values.ndim - 1))
    return whole


def _steps(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into steps: (text, first word, hashed words, filled up with ``N_TERMS``)."""
    steps = -(-chunk.n_words // STEP_WORDS)
    first_step = np.append(0, np.cumsum(steps))
    text = np.repeat(np.arange(chunk.size), steps)
    within = np.arange(len(text)) - first_step[text]
    place = (first_step[chunk.text] * STEP_WORDS) + np.arange(len(chunk.words)) - chunk.first[chunk.text]
    padded = np.full(len(text) * STEP_WORDS, N_TERMS)
    padded[place] = _terms(chunk)
    return text, within * STEP_WORDS, padded.reshape(-1, STEP_WORDS)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_cosine: float = 0.35,
    min_common: float = 0.7,
    min_common_with_answer: float = 0.45,
    answer_words: int = 6,
) -> DataFrame:
    """Find every benchmark item that a document holds.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``; without
    one, the item's last ``answer_words`` words stand for it. A passage leaks an
    item if their common subsequence covers ``min_common`` of the item's words,
    or ``min_common_with_answer`` when the passage holds the answer word for
    word. A-Z count as a-z. Passages are compared from a cosine of
    ``min_cosine`` on, or less where item and passage differ so much in length
    that even an item held word for word would stay below it.

    Returns one row for each document row and leaked item: ``doc_id``,
    ``item_id``, ``first_word`` of the best passage, its ``cosine``, ``common``
    (the share covered) and ``has_answer``. Missing and empty texts leak
    nothing, and empty items are never found. Other columns are ignored.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    benchmark = benchmark.where("text is not null").select(
        "item_id", F.lower("text").alias("text"), F.lower(answer.cast("string")).alias("answer")
    )
    documents = documents.select("doc_id", F.lower("text").alias("text"))
    weights = term_weights(documents)
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, cosine double, common double, has_answer boolean"
    found = None
    parts = max(1, math.ceil(benchmark.count() / ITEMS_AT_ONCE))
    for part in range(parts):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        leaks = _search(documents, items, weights, schema, min_cosine, min_common, min_common_with_answer, answer_words)
        found = found.union(leaks) if found else leaks
    return found


def _candidates(blocks: list[LatentBlock], steps, text, length, min_cosine: float, part: float):
    """Passages and the items that they are close to: (passage, item, cosine)."""
    for block in blocks:
        passages = block.passages(steps, text)
        shortest, longest = block.lengths.min(), block.lengths.max()
        units = block.vectors / block.lengths[:, None]
        # A passage can't be closer to an item than to the latent space itself.
        least = np.minimum(min_cosine * length, part * np.minimum(shortest, length**2 / longest)).astype(np.float32)
        near = np.flatnonzero(np.linalg.norm(passages, axis=1) >= 0.999 * least)
        for i in range(0, len(near), 4096):
            some = near[i : i + 4096]
            closeness = passages[some] @ units.T
            p, item = np.nonzero(closeness >= 0.999 * least[some, None])
            cosine, ratio = closeness[p, item] / length[some[p]], length[some[p]] / block.lengths[item]
            close = cosine >= np.minimum(min_cosine, part * np.minimum(ratio, 1 / ratio))
            yield from zip(some[p[close]], block.numbers[item[close]], cosine[close].tolist())


def _search(documents, items: pa.Table, weights, schema, min_cosine, min_common, with_answer, answer_words):
    weights = np.append(weights, np.float32(0))
    texts, answers, terms = [], [], []
    for name, out in (("text", texts), ("answer", answers)):
        for _, chunk in chunks(items[name].combine_chunks()):
            out += [chunk.words[a:b].tolist() for a, b in zip(chunk.first, chunk.first[1:])]
            if name == "text":
                terms += np.split(_terms(chunk), chunk.first[1:-1])
    answers = [answer or text[-answer_words:] for text, answer in zip(texts, answers)]
    blocks = latent_blocks(terms, weights)
    # An item that is held word for word has at least half its square in one passage, or fills one.
    part = min(with_answer, 0.5)
    ids = items["item_id"].combine_chunks()

    def work(batch, row, chunk):
        text, start, steps = _steps(chunk)
        length = np.maximum(np.sqrt(_over_steps((weights[steps] ** 2).sum(1), text)), 1e-9)
        best: dict = {}
        for passage, item, cosine in _candidates(blocks, steps, text, length, min_cosine, part):
            wanted = texts[item]
            # Wide enough for an item that the passage holds only in part.
            spare = max(STEP_WORDS, len(wanted) - STEP_WORDS)
            first = chunk.first[text[passage]]
            a = max(first, first + start[passage] - spare)
            b = min(chunk.first[text[passage] + 1], first + start[passage] + PASSAGE_STEPS * STEP_WORDS + spare)
            words = chunk.words[a:b].tolist()
            common = common_subsequence(wanted, words) / len(wanted)
            if common < with_answer:
                continue
            answer = answers[item]
            has = any(words[j : j + len(answer)] == answer for j in range(len(words) - len(answer) + 1))
            if common >= min_common or has:
                key, value = (text[passage], item), (common, cosine, int(a - first), has)
                best[key] = max(best.get(key, value), value)
        if not best:
            return None
        at, item = (np.array(x) for x in zip(*best))
        common, cosine, a, has = zip(*best.values())
        return {
            "doc_id": batch.column(0).take(pa.array(at + row)),
            "item_id": ids.take(pa.array(item)),
            "first_word": np.array(a),
            "cosine": np.array(cosine),
            "common": np.array(common),
            "has_answer": np.array(has),
        }

    return map_texts(documents, work, schema)
