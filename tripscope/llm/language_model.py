"""Score texts with a hashed maximum-entropy language model.

A token is a lower-case word or the end of its text. The most frequent words
have a slot each; all others share slots by their last letters. The model gives
a token's slot from the two tokens before it, and the slot's words keep their
smoothed shares of the training corpus:

    P(token | before) = P(class | before) P(slot | class, before) P(token | slot)

The two softmaxes of 32 classes and 32 slots a class take the place of one over
all slots. Their features are the previous token, the one before it (a skip) and
both together, hashed into tables whose rows, like the words that contexts tell
apart, grow with the corpus.

Training starts from plain word shares and follows the gradient over all texts:
what each feature row was seen with, less what the model expects there. Tasks
add up their parts of it, so the result doesn't depend on how texts are dealt to
tasks, and a rare context learns from every place where it occurs.

Word counts have no size bound. The most frequent are sent to every task, which
covers most tokens, and the rest are joined by word.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.lineage import stored
from tripscope.llm.vectors import sum_over_tasks
from tripscope.llm.words import Chunk, chunks, mix

N_CLASSES = N_IN_CLASS = 32
N_SLOTS = N_CLASSES * N_IN_CLASS
N_ENDINGS = 256
N_SINGLE = N_SLOTS - N_ENDINGS
#: Words whose counts every task holds: 2 MB.
N_FREQUENT = 1 << 17
END = np.uint64(0x5851F42D4C957F2D)

#: Feature rows for a corpus of ``SMALL_CORPUS`` tokens. They double with every 32-fold
#: corpus, which keeps the slot table below 100 MB at 100 TB of text.
CLASS_ROWS = 1 << 13
SLOT_ROWS = 1 << 15
SMALL_CORPUS = 1 << 22
#: Step sizes. A token has three features, so full steps would go too far.
RATES = (0.6, 0.5)
#: Tokens that each feature row is taken to have seen beforehand, in plain word shares.
PRIOR = 20
#: Tokens whose features and shares fit in a core's cache.
BATCH = 2048


@dataclass
class Vocabulary:
    """Training counts: of the most frequent words one by one, of the others by shared slot.

    ``contexts`` are the words that features tell apart, most frequent first.
    """

    words: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    n_tokens: int
    n_words: int
    slot_mass: np.ndarray


@dataclass
class LanguageModel:
    """``counts`` is the table of all training tokens, the rest has a fixed size."""

    counts: DataFrame
    vocabulary: Vocabulary
    weights: Weights


@dataclass
class Weights:
    """Feature rows of both softmaxes, and the logarithms of plain word shares.

    The rows of ``by_slot`` are dealt evenly to the classes, in order.
    """

    by_class: np.ndarray
    by_slot: np.ndarray
    class_bias: np.ndarray
    slot_bias: np.ndarray


def tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and ends of all texts in order: hash, ending bucket and text."""
    last = chunk.end - 1
    previous = np.maximum(last - 1, chunk.start)
    before = np.maximum(last - 2, chunk.start)
    letters = [chunk.data[x].astype(np.uint64) | np.uint64(0x20) for x in (last, previous, before)]
    ending = mix(letters[0] * np.uint64(65536) + letters[1] * np.uint64(256) + letters[2]) % np.uint64(N_ENDINGS)
    at = chunk.first[1:]
    return (
        np.insert(chunk.words, at, END),
        np.insert(ending.astype(np.int64), at, 0),
        np.insert(chunk.text, at, np.arange(chunk.size)),
    )


def count_tokens(documents: DataFrame) -> DataFrame:
    """How often each token occurs: ``(word, ending, n)``. Tasks count before anything is shuffled."""

    def count(batches):
        for batch in batches:
            found = [tokens(chunk)[:2] for _, chunk in chunks(batch.column(0), lower=True)]
            words, first, n = np.unique(np.concatenate([x[0] for x in found]), return_index=True, return_counts=True)
            ending = np.concatenate([x[1] for x in found])[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(ending.astype(np.int16)), pa.array(n)], ["word", "ending", "n"]
            )

    rows = documents.select("text").mapInArrow(count, "word long, ending short, n long")
    return rows.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def growth(n_tokens: int) -> int:
    """How many times the feature tables double for a corpus of this size."""
    return max(0, round(math.log2(max(n_tokens, 1) / SMALL_CORPUS) / 5))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(N_FREQUENT).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    shared = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    mass = np.ones(N_SLOTS)
    np.add.at(mass, N_SINGLE + shared["ending"].to_numpy(), (shared["n"].to_numpy() + shared["words"].to_numpy()))
    endings = top["ending"].to_numpy()[:N_SINGLE]
    np.subtract.at(mass, N_SINGLE + endings.astype(int), n[:N_SINGLE] + 1)
    mass[: len(endings)] = n[: len(endings)] + 1
    order = np.argsort(words)
    n_tokens = int(shared["n"].to_numpy().sum())
    return Vocabulary(
        words[order],
        n[order],
        words[: (CLASS_ROWS << growth(n_tokens)) // 4],
        n_tokens,
        int(shared["words"].to_numpy().sum()),
        mass,
    )


def starting_weights(vocabulary: Vocabulary) -> Weights:
    mass = vocabulary.slot_mass.reshape(N_CLASSES, N_IN_CLASS)
    doubled = growth(vocabulary.n_tokens)
    return Weights(
        np.zeros((CLASS_ROWS << doubled, N_CLASSES), np.float32),
        np.zeros((SLOT_ROWS << doubled, N_IN_CLASS), np.float32),
        np.log(mass.sum(1) / mass.sum()).astype(np.float32),
        np.log(mass / mass.sum(1, keepdims=True)).astype(np.float32),
    )


class _Slots:
    """Finds the slot of each token, and the number by which features know it."""

    def __init__(self, vocabulary: Vocabulary):
        self.order = np.argsort(vocabulary.contexts)
        self.words = vocabulary.contexts[self.order]

    def __call__(self, words: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rank = np.full(len(words), len(self.words))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            rank = np.where(self.words[at] == words, self.order[at], rank)
        context = np.where(rank < len(self.words), rank, len(self.words) + ending)
        return np.where((rank < N_SINGLE) & (rank < len(self.words)), rank, N_SINGLE + ending), context


def features(context: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Three hashed features of each token: the previous token, the one before it, and both."""
    out = []
    for back in (1, 2):
        # Numbers begin at 1, as 0 stands for the start of a text.
        before = np.zeros(len(context), np.uint64)
        before[back:] = np.where(text[back:] == text[:-back], context[:-back] + 1, 0)
        out.append(before)
    one, two = out
    kinds = [np.uint64(kind << 60) for kind in (1, 2, 3)]
    return np.stack([mix(one + kinds[0]), mix(two + kinds[1]), mix((one << np.uint64(30)) + two + kinds[2])])


def _rows(weights: Weights, found: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of both tables that hold the features of some tokens of the given classes."""
    own = len(weights.by_slot) // N_CLASSES
    by_slot = (found >> np.uint64(32)) % np.uint64(own)
    return (found % np.uint64(len(weights.by_class))).astype(np.int64), by_slot.astype(np.int64) + kind * own


def _logits(weights: Weights, class_rows: np.ndarray, slot_rows: np.ndarray, kind: np.ndarray):
    """Unscaled logarithms of the class and slot shares of some tokens, at most 0."""
    for table, rows, bias in (
        (weights.by_class, class_rows, weights.class_bias),
        (weights.by_slot, slot_rows, weights.slot_bias.take(kind, 0)),
    ):
        x = table.take(rows[0], 0) + bias
        for r in rows[1:]:
            x += table.take(r, 0)
        x -= x.max(1, keepdims=True)
        yield x


def log_shares(weights: Weights, slots: np.ndarray, context: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Base-10 log probability of each token's slot given the tokens before it."""
    found, out = features(context, text), np.zeros(len(slots))
    for i in range(0, len(slots), BATCH):
        kind, inner = np.divmod(slots[i : i + BATCH], N_IN_CLASS)
        row = np.arange(len(kind))
        for x, chosen in zip(_logits(weights, *_rows(weights, found[:, i : i + BATCH], kind), kind), (kind, inner)):
            out[i : i + BATCH] += x[row, chosen] - np.log(np.exp(x).sum(1))
    return out / math.log(10)


def add_observed(weights: Weights, totals: list[np.ndarray], found: np.ndarray, slots: np.ndarray) -> None:
    """Count which class and slot came with each feature row; rows of both tables are equally long."""
    kind, inner = np.divmod(slots, N_IN_CLASS)
    for total, rows, chosen in zip(totals, _rows(weights, found, kind), (kind, inner)):
        for r in rows:
            np.add.at(total, r * N_CLASSES + chosen, 1.0)


def add_expected(weights: Weights, totals: list[np.ndarray], found: np.ndarray, slots: np.ndarray) -> None:
    """Add up the class and slot shares that the model gives with each feature row."""
    kind = slots // N_IN_CLASS
    rows = _rows(weights, found, kind)
    for total, own, x in zip(totals, rows, _logits(weights, *rows, kind)):
        np.exp(x, out=x)
        x /= x.sum(1, keepdims=True)
        shares, width = x.ravel().astype(np.float64), np.arange(x.shape[1])
        for r in own:
            np.add.at(total, (r[:, None] * len(width) + width).ravel(), shares)


def _sum_tokens(documents: DataFrame, vocabulary: Vocabulary, weights: Weights, add: Callable) -> list[np.ndarray]:
    """Add up a number per entry of both weight tables over all tokens."""
    tables = weights.by_class, weights.by_slot

    def work(batches):
        slot_of, totals = _Slots(vocabulary), [np.zeros(x.size) for x in tables]
        for batch in batches:
            for _, chunk in chunks(batch.column(0), lower=True):
                words, ending, text = tokens(chunk)
                slots, context = slot_of(words, ending)
                found = features(context, text)
                for i in range(0, len(slots), BATCH):
                    add(weights, totals, found[:, i : i + BATCH], slots[i : i + BATCH])
        return np.concatenate(totals)

    total = sum_over_tasks(documents.select("text"), work, sum(x.size for x in tables))
    cut = weights.by_class.size
    return [part.reshape(x.shape).astype(np.float64) for part, x in zip((total[:cut], total[cut:]), tables)]


def _step(table: np.ndarray, bias: np.ndarray, observed: np.ndarray, expected: np.ndarray, rate: float) -> np.ndarray:
    """Move each weight along its gradient, observed less expected, scaled to what its row has seen.

    The logarithm of the ratio is that gradient over the expected count where
    the two are close, and stays bounded where they are not.
    """
    plain, own = np.exp(bias.astype(np.float64)), np.exp(table + bias.astype(np.float64))
    own /= own.sum(1, keepdims=True)
    return (table + rate * np.log((observed + PRIOR * plain) / (expected + PRIOR * own))).astype(np.float32)


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Learn from all given texts. The result doesn't depend on their order or partitions."""
    counts = stored(count_tokens(documents))
    vocabulary = read_vocabulary(counts)
    weights = starting_weights(vocabulary)
    biases = weights.class_bias[None], np.repeat(weights.slot_bias, len(weights.by_slot) // N_CLASSES, 0)
    observed = _sum_tokens(documents, vocabulary, weights, add_observed)
    # Plain word shares expect the same after any token, which takes no pass over the texts.
    expected = [seen.sum(1, keepdims=True) * np.exp(bias) for seen, bias in zip(observed, biases)]
    for i, rate in enumerate(RATES):
        if i:
            expected = _sum_tokens(documents, vocabulary, weights, add_expected)
        tables = weights.by_class, weights.by_slot
        by_class, by_slot = (_step(*x, rate) for x in zip(tables, biases, observed, expected))
        weights = Weights(by_class, by_slot, weights.class_bias, weights.slot_bias)
    return LanguageModel(counts, vocabulary, weights)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every text under the model and under plain word shares.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` and ``score``, the last
    two being base-10 log probabilities of the whole text: of add-one word
    shares, and of the model. A missing text counts as an empty one, which is
    its end alone. Repeated rows are scored one by one; other columns are
    ignored.
    """
    vocabulary, weights = model.vocabulary, model.weights
    log_mass = np.log10(vocabulary.slot_mass)

    def work(batches):
        slot_of = _Slots(vocabulary)
        for batch in batches:
            for row, chunk in chunks(batch.column(2), lower=True):
                words, ending, text = tokens(chunk)
                slots, context = slot_of(words, ending)
                shared = slots >= N_SINGLE
                count = np.zeros(len(words), np.int64)
                if len(vocabulary.words):
                    at = np.minimum(np.searchsorted(vocabulary.words, words), len(vocabulary.words) - 1)
                    count = np.where(vocabulary.words[at] == words, vocabulary.counts[at], 0)
                each = log_shares(weights, slots, context, text) - np.where(shared, log_mass[slots], 0)
                known = np.log10(count + 1)

                def total(x, text=text, size=chunk.size):
                    return np.bincount(text, x, size)

                rare = np.flatnonzero(count == 0)
                rare = rare[np.lexsort((words[rare], text[rare]))]
                bounds = np.searchsorted(text[rare], np.arange(chunk.size + 1)).astype(np.int32)
                columns = {
                    "row": batch.column(0).slice(row, chunk.size),
                    "doc_id": batch.column(1).slice(row, chunk.size),
                    "n_tokens": chunk.n_words + 1,
                    "frequent": total(count > 0).astype(np.int64),
                    "words_log": total(known),
                    "model_log": total(each + np.where(shared, known, 0)),
                    "rare": pa.ListArray.from_arrays(bounds, words[rare].view(np.int64)),
                }
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], list(columns))

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_tokens long, frequent long, words_log double, model_log double, rare array<long>"
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    # Stored, so that the row numbers below are those of one evaluation.
    scored = stored(numbered.mapInArrow(work, schema))
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    mass = vocabulary.n_tokens + vocabulary.n_words + 1
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("words_log") + rare_log - F.col("n_tokens") * F.log10(F.lit(float(mass)))).alias("base_score"),
        (F.col("model_log") + rare_log).alias("score"),
    )
