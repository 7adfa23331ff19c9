"""Group spelling variants of words through sorted permuterm rotations.

A word ``ab`` with an end mark has the rotations ``b$a``, one for every place in
it. Two words that differ in one letter, ``acb`` and ``adb``, have rotations that
agree up to their last letter: ``b$a`` and then ``c`` or ``d``. If the letter is
missing in one of them, ``b$a`` is a whole rotation of that word. So all words
one edit apart lie together in the sorted rotations, in groups that share all but
the edited letter. A group has at most one word per letter, and one without it.

Rotations of a long word would take the square of its length. Long words are
therefore sorted by rotations that skip one of a few blocks instead of one letter,
and the words that meet are compared in full.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.lineage import stored

WORD = r"[A-Za-zÀ-ÿ]+"
#: Stands for the end of a word, so it must not be a letter.
END = "$"
#: Words with more letters are compared block by block.
LONG_WORD = 64
BLOCKS = 8


def count_words(documents: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_letters`` occurs, A-Z counted as a-z."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))
    words = documents.select(F.explode(runs).alias("word")).where(F.length("word") >= min_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _near_short(words: DataFrame) -> DataFrame:
    """Per word and group of rotations: how many words are one edit away, and the most frequent of them."""
    places = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    after = F.expr("substring(word, at + 1)")
    whole = F.struct(F.concat(after, F.lit(END), F.expr("left(word, at)")).alias("shared"), F.lit("").alias("letter"))
    but_last = F.struct(
        F.concat(after, F.lit(END), F.expr("left(word, at - 1)")).alias("shared"),
        F.expr("substring(word, at, 1)").alias("letter"),
    )
    rotations = places.select("n", F.explode(F.array(whole, F.when(F.col("at") > 0, but_last))).alias("r"))
    rotations = rotations.select("r.*", "n").where("shared is not null")
    group = Window.partitionBy("shared")
    met = rotations.withColumn("group", F.collect_list(F.struct("letter", "n")).over(group)).where("size(group) > 1")
    before, behind = F.substring_index("shared", END, -1), F.substring_index("shared", END, 1)

    def is_near(other):
        both = F.concat("letter", other["letter"])
        # A letter missing from a row of equal ones is missing at any of their places; only the first counts.
        return (other["letter"] != F.col("letter")) & ((F.length(both) == 2) | ~F.endswith(F.col("shared"), both))

    near = F.transform(
        F.filter("group", is_near),
        lambda x: F.struct((-x["n"]).alias("order"), F.concat(before, x["letter"], behind).alias("word")),
    )
    found = met.select(F.concat(before, "letter", behind).alias("word"), near.alias("near"))
    return found.select("word", F.size("near").alias("n_near"), F.array_min("near").alias("best"))


def _near_long(words: DataFrame, long_word: int) -> DataFrame:
    """The same for pairs of which one word at least is long."""
    longest = words.where(F.length("word") >= long_word)
    # A word meets those of its own length, and one letter longer ones as if they had its length.
    size = F.explode(F.array(F.length("word"), F.length("word") - 1))
    sized = longest.select("word", "n", size.alias("size"))
    blocks = sized.select("*", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"))
    left, right = f"size * block div {BLOCKS}", f"size - size * (block + 1) div {BLOCKS}"
    shared = F.concat(F.expr(f"right(word, {right})"), F.lit(END), F.expr(f"left(word, {left})"))
    keyed = blocks.select("word", "n", "size", "block", shared.alias("shared"))
    pairs = keyed.alias("x").join(keyed.alias("y"), ["size", "block", "shared"]).where(
        f"x.word != y.word and greatest(length(x.word), length(y.word)) > {long_word}"
    )
    pairs = pairs.select("x.word", F.col("y.word").alias("other"), F.col("y.n").alias("n")).distinct()
    near = pairs.where(F.levenshtein("word", "other", 1) == 1)
    return near.select("word", F.lit(1).alias("n_near"), F.struct((-F.col("n")).alias("order"), F.col("other").alias("word")).alias("best"))


def near_words(words: DataFrame, long_word: int = LONG_WORD) -> DataFrame:
    """For each of ``(word, n)`` with a word one edit away: ``(word, n_near, near, near_n)``.

    An edit inserts, deletes or replaces one letter. ``near`` is the most
    frequent such word, the first in code-point order among equals.
    """
    found = _near_short(words.where(F.length("word") <= long_word)).union(_near_long(words, long_word))
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")).where("n_near > 0")
    return best.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.order")).alias("near_n"))


def group_spellings(
    documents: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10, long_word: int = LONG_WORD
) -> DataFrame:
    """Find for every frequent enough word the form it is probably a misspelling of.

    A word's ``form`` is its most frequent near word, if that occurs at least
    ``ratio`` times as often; ``root`` is the last form reached from it, or the
    word itself. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and
    ``form_n``, one row per word. Missing and empty texts hold no words; other
    columns, repeated rows and ids play no part except that repeats count.
    """
    words = stored(count_words(documents, min_letters, min_count))
    is_form = F.col("near_n") >= ratio * F.col("n")
    judged = stored(
        words.join(near_words(words, long_word), "word", "left").select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        )
    )
    forms = judged.where("form is not null").select("word", "form")
    most = judged.agg(F.max("n")).first()[0] or 1
    roots = forms.withColumnRenamed("form", "root")
    # Each form is ``ratio`` times as frequent as the word before it, which bounds the steps.
    for _ in range(int(math.log(most, ratio))):
        further = forms.toDF("root", "further")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
