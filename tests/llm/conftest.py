"""Small tables that the tests build themselves."""

from __future__ import annotations

import random

import pytest

WORDS = [f"w{i:03d}" for i in range(400)]


def made_up_text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: nulls, empty and long texts, copies, near copies and clashing columns."""
    base, other = made_up_text(1, 120), made_up_text(2, 90)
    near = base.split()
    near[60] = "changed"
    rows = [
        (1, base, "a"),
        (2, base.upper(), "a"),
        (3, " ".join(near), "b"),
        (4, other, None),
        (5, other + "\n" + made_up_text(3, 40), "b"),
        (6, None, "b"),
        (7, "", "a"),
        (8, " \t\n\x0b ", "a"),
        (9, "one", "c"),
        (10, "one two", None),
        (11, made_up_text(4, 20_000), "c"),
        (12, "Größe 👍 ß x " * 12, "c"),
        (None, other, "a"),
    ]
    rows = [(*r, "x", 5, "y") for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, band string, size int, target string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
