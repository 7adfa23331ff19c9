"""Runs of repeated words against a search over every period."""

from __future__ import annotations

import random
import re

import numpy as np

from tripscope.llm.periodic_runs import find_runs, runs_of


def expected(words: list, min_words: int) -> list:
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= max(period, min_words - period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((*run, period) for run, period in found.items())


def test_runs_equal_a_search_over_all_periods():
    draw = random.Random(1)
    for _ in range(1500):
        words = [draw.randrange(draw.choice((1, 2, 3, 5))) for _ in range(draw.randint(1, 70))]
        if draw.random() < 0.5:
            start, period = draw.randrange(len(words)), draw.randint(1, 9)
            words = (words[: start + period] + words[start : start + period] * 9)[: len(words)]
        min_words = draw.choice((2, 4, 5, 12))
        assert [tuple(r) for r in runs_of(np.array(words, np.uint64), min_words).tolist()] == expected(words, min_words)


def test_documents_lose_what_repeats(spark, odd_documents, no_documents):
    more = [
        (20, "start " + "a b c " * 30 + "end", None),
        (20, "x\n" * 11 + "y " + "x\n" * 12, None),
        (None, "again " * 50_000, None),
        (21, "ä é " * 6 + "ä", None),
    ]
    more += [(22 + i, " ".join(f"w{j % 13}" for j in range(i, 60 + i)), None) for i in range(3)]
    rows = spark.createDataFrame(more, "doc_id long, text string, runs string").union(
        odd_documents.selectExpr("doc_id", "text", "source")
    )
    texts = sorted((r.doc_id or -1, r.text or "") for r in rows.collect())
    got = find_runs(rows).collect()
    assert len(got) == len(texts)
    left = {(r.doc_id or -1, r.text): r for r in got}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = expected(words, 12) if len(words) < 1000 else [(0, 50_000, 1)] if doc_id == -1 else []
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        r = left[doc_id, " ".join(w for i, w in enumerate(words) if i not in gone)]
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
    assert find_runs(no_documents).count() == 0
