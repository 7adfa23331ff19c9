"""Spelling groups against a comparison of every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tripscope.llm.spelling import group_spellings


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def expected(texts: list, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> dict:
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for w in runs if len(w) >= min_letters)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return out


def found(texts: list, spark, **options) -> dict:
    rows = [(t, "x", i) for i, t in enumerate(texts)]
    grouped = group_spellings(spark.createDataFrame(rows, "text string, word string, n int"), **options)
    return {r.word: tuple(r)[1:] for r in grouped.collect()}


@pytest.mark.parametrize("long_word", [64, 5])
def test_groups_equal_all_pairs(spark, long_word):
    draw = random.Random(3)
    words = ["".join(draw.choices("aaabÀé", k=draw.randint(3, 9))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, weights=[4000 // (i + 1) for i in range(300)], k=200)) for _ in range(40)]
    got = found(texts, spark, min_letters=4, ratio=3, long_word=long_word)
    assert got == expected(texts, min_letters=4, ratio=3)
    assert any(form for form, *_ in got.values())


def test_chains_of_forms_and_odd_texts(spark):
    texts = ["abcdefgh " * 400, "abcdefg " * 40, "abcdef " * 9, "bcdefg1bcdefgh " * 4, None, "", "$$$", "ABCDEFGÉ abcdefgé " * 2]
    got = found(texts, spark, min_letters=6, ratio=10)
    assert got == expected(texts, min_letters=6)
    assert found([None, ""], spark) == {}


def test_very_long_words(spark):
    long = "".join(random.Random(1).choices("acgt", k=30_000))
    texts = [f"{long} " * 20, f"{long[:777]}{long[778:]} " * 2, f"{long}a " * 2, f"x{long[1:]} " * 2, f"{long[:-2]} " * 2]
    got = found(texts, spark)
    assert [got[w][3] for w in (long, long[:777] + long[778:], long[:-2])] == [3, 1, 0]
    assert got[long + "a"][:2] == (long, long)
