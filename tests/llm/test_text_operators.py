"""Operators on whole texts against plain-Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripscope.llm import queries, substring_dedup
from tripscope.llm.decontamination import common_subsequence, find_leaks
from tripscope.llm.labelled import with_good_label
from tripscope.llm.language_model import fit_language_model, growth, score_texts
from tripscope.llm.near_duplicates import group_near_duplicates
from tripscope.llm.quality_classifier import fit_quality_model, keep_good, score_quality
from tripscope.llm.quality_rules import log_ratios, score_documents
from tripscope.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(documents) -> dict:
    return {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}


def test_quality_rules_count_exactly(odd_documents, no_documents):
    ratios = log_ratios(odd_documents, odd_documents)
    expected = texts(odd_documents)
    rows = score_documents(odd_documents, ratios).collect()
    assert len(rows) == len(expected)
    for r in rows:
        text = expected[r.doc_id]
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert math.isfinite(r.score) and not (r.kept and r.base_failed)
    assert score_documents(no_documents, ratios).count() == 0


def test_quality_rules_reject_what_is_unlike_trusted_texts(spark):
    good = [(i, " ".join(f"plain{(i * j) % 50}" for j in range(60))) for i in range(40)]
    # Junk made up for the test.
    junk = [(100 + i, " ".join(f"##{(i * j) % 70}%%" for j in range(60))) for i in range(10)]
    documents = spark.createDataFrame(good + junk, "doc_id long, text string")
    trusted = documents.where("doc_id < 20")
    kept = {r.doc_id for r in score_documents(documents, log_ratios(trusted, documents), max_repeat_percent=100).where("kept").collect()}
    assert kept == {i for i, _ in good}


def test_quality_rules_trust_all_good_documents(spark, tmp_path, monkeypatch):
    ids = spark.range(60_000).withColumnRenamed("id", "doc_id")
    ids.withColumn("text", F.lit("a b c d")).write.parquet(f"{tmp_path}/documents.parquet")
    ids.withColumn("quality", (F.col("doc_id") > 0).cast("int")).write.parquet(f"{tmp_path}/labels.parquet")
    trusted = []
    monkeypatch.setattr(queries, "log_ratios", lambda good, all: trusted.append(good.count()) or log_ratios(good, all))
    queries.document_rules(spark, str(tmp_path))
    assert trusted == [59_999]


def test_good_labels_are_found_without_shuffling_texts(spark, tmp_path, capsys):
    rows = spark.range(40_000).select((F.col("id") % 39_990).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    rows = rows.union(spark.createDataFrame([(None, "no id"), (50_000, None)], "doc_id long, text string"))
    rows.coalesce(1).write.parquet(f"{tmp_path}/one")
    rows.where("doc_id < 100").repartition(3).write.parquet(f"{tmp_path}/three")
    documents = spark.read.parquet(f"{tmp_path}/one", f"{tmp_path}/three")
    labels = spark.range(50_001).selectExpr("id", "int(id % 3 = 0 or id = 50000)")
    labels = labels.union(spark.createDataFrame([(3, 0), (4, 1), (6, None), (None, 1)], "id long, quality int")).toDF("doc_id", "quality")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        good = with_good_label(documents, labels)
        found = Counter(map(tuple, good.collect()))
        good.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    is_good = lambda i: i is not None and i != 3 and (i % 3 == 0 or i == 50_000)
    assert found == Counter(tuple(r) for r in documents.collect() if is_good(r.doc_id))
    shuffled = re.findall(r"^\(\d+\) Exchange *\n(?:Input|Output).*", capsys.readouterr().out, re.M)
    assert shuffled and not any("text#" in x for x in shuffled)


def test_quality_classifier_separates_unseen_documents(spark, odd_documents, no_documents):
    rows = [(i, " ".join(f"plain{(i * j) % 97}" for j in range(40)), 1) for i in range(300)]
    rows += [(1000 + i, " ".join(f"JUNK{(i * j) % 97}!!" for j in range(40)), 0) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    held_out = F.col("doc_id") % 4 == 0
    model = fit_quality_model(table.where(~held_out), table.where(~held_out).select("doc_id", "quality"))
    scored = score_quality(table.where(held_out), model).collect()
    assert all((r.score >= 0.3) == (r.doc_id < 1000) for r in scored)
    odd = score_quality(odd_documents, model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert keep_good(table, model, 0.3).where("quality = 0").isEmpty()
    # Without any label every score is the prior.
    untrained = fit_quality_model(no_documents, table.select("doc_id", "quality").limit(0))
    assert {r.score for r in score_quality(odd_documents, untrained).collect()} == {0.5}


def test_language_model_base_scores_and_learning(odd_documents, no_documents):
    training = odd_documents.where("doc_id != 4")
    scored = {r.doc_id: r for r in score_texts(odd_documents, fit_language_model(training)).collect()}
    tokens = {i: [*WORD.findall(t.translate(LOWER)), None] for i, t in texts(odd_documents).items()}
    counts = Counter(w for i in tokens if i not in (None, 4) for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    assert set(scored) == set(tokens)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        r = scored[i]
        assert (r.n_tokens, r.train_tokens) == (len(words), total)
        assert r.n_known == sum(w in counts for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    empty = score_texts(odd_documents, fit_language_model(no_documents)).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in empty)


def test_language_model_learns_alike_from_any_partitions(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(40)]

    def text() -> str:
        # Made up for the test: the next word mostly follows from the last one.
        at, out = draw.randrange(40), []
        for _ in range(60):
            at = (at * 7 + 3) % 40 if draw.random() < 0.8 else draw.randrange(40)
            out.append(words[at])
        return " ".join(out)

    documents = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    training, unseen = documents.where("doc_id < 300"), documents.where("doc_id >= 300")
    totals = []
    for n in (1, 32):
        model = fit_language_model(training.repartition(n))
        totals.append(score_texts(unseen, model).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first())
    (one, base, n_tokens), (many, _, _) = totals
    assert abs(one - many) / n_tokens < 0.001
    assert (one - base) / n_tokens > 0.5


def test_language_model_tables_grow_with_the_corpus():
    sizes = [growth(n) for n in (0, 1 << 22, 1 << 27, 1 << 32, 1 << 44)]
    assert sizes == [0, 0, 1, 2, 4]


def test_passage_groups_keep_their_size(spark, monkeypatch):
    texts = [(i, " ".join(f"a b c d x{i}_{j}" for j in range(20))) for i in range(50)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    # 88 runs a text, most of which begin with one of few words.
    for size in (100, 1000):
        monkeypatch.setattr(substring_dedup, "GROUP_RUNS", size)
        groups, further = substring_dedup.group_prefixes(documents, 13)
        assert 50 * 88 / size <= groups.max() + 1 + further <= 4 * 50 * 88 / size + 4


@pytest.mark.parametrize("group_runs", [substring_dedup.GROUP_RUNS, 8])
def test_repeated_passages_leave_only_their_first_document(odd_documents, no_documents, monkeypatch, group_runs):
    # Small groups make frequent prefixes longer, up to whole runs.
    monkeypatch.setattr(substring_dedup, "GROUP_RUNS", group_runs)
    expected = texts(odd_documents.where("doc_id is not null"))
    rows = {r.doc_id: r for r in remove_repeats(odd_documents, words=13).collect()}
    first: dict = {}
    words = {i: WORD.findall(t) for i, t in sorted(expected.items())}
    for i, w in words.items():
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    for i, w in words.items():
        gone = {j + k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(13)}
        assert rows[i].text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(gone))
    assert rows[None].text == ""
    assert remove_repeats(no_documents).count() == 0


def test_near_duplicates_match_all_pairs(spark, odd_documents, no_documents):
    chain = [f"c{i}" for i in range(60)]
    rows = []
    for i in range(40):
        chain[(7 * i) % 60] = f"n{i}"
        rows.append((100 + i, " ".join(chain)))
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    for size in (2, 5):
        sets = {}
        for i, text in texts(documents.where("doc_id is not null")).items():
            w = WORD.findall(text.translate(LOWER))
            sets[i] = set(zip(*(w[j:] for j in range(size)))) if len(w) >= size else {tuple(w)} - {()}
        links = defaultdict(set)
        for i, a in sets.items():
            for j, b in sets.items():
                if a & b and 100 * len(a & b) >= 80 * len(a | b):
                    links[i].add(j)
        lowest = {}
        for i in sorted(sets):
            reach, seen = [i], {i}
            while reach:
                new = links[reach.pop()] - seen
                seen |= new
                reach += new
            lowest[i] = min(seen)
        found = {r.doc_id: r for r in group_near_duplicates(documents, size, 80).where("doc_id is not null").collect()}
        assert {i: r.component_id for i, r in found.items()} == lowest
        assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
        assert {i for i, r in found.items() if r.kept} == set(lowest.values())
    assert group_near_duplicates(no_documents).count() == 0


def test_no_link_between_short_documents_is_lost(spark):
    # Each second document adds a word to the one before it, so they share four of five word pairs.
    base = [" ".join(f"s{i}w{j}" for j in range(5)) for i in range(600)]
    rows = [row for i, text in enumerate(base) for row in ((2 * i, text), (2 * i + 1, text + " more"))]
    groups = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2, percent=80)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i - i % 2 for i in range(1200)}


def test_leaks_are_found_in_any_case_and_paraphrased(spark, odd_documents, no_documents):
    item = "the quick brown fox meets a lazy dog near an old mill while seven ducks sleep under blue stars"
    looser = "the brown fox sees some dog near this mill while many ducks rest there sleep under blue stars"
    rows = [(1, "x y z " * 30 + item.upper() + " é" * 40), (2, looser), (3, "the a an near while under " * 20), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item, "Blue stars"), (8, None, None), (9, "", None)], "item_id long, text string, answer string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(documents, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[1, 7].common == 1 and found[2, 7].has_answer
    assert find_leaks(odd_documents, benchmark).count() == 0
    assert find_leaks(no_documents, benchmark).count() == 0


def test_every_verbatim_leak_is_found_in_large_benchmarks(spark):
    # Texts made up for the test; each item is planted in the middle of a document of its own.
    draw = random.Random(5)
    words = [f"v{i}" for i in range(6000)]

    def text(n):
        return " ".join(words[int(len(words) * draw.random() ** 3)] for _ in range(n))

    lengths = [draw.choice((draw.randint(6, 12), draw.randint(15, 59), draw.randint(60, 150))) for _ in range(2400)]
    items = [(i, text(n)) for i, n in enumerate(lengths)]
    rows = [(i, f"{text(draw.randint(0, 90))} {item} {text(60)}") for i, item in items]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_leaks(documents, spark.createDataFrame(items, "item_id long, text string"))
    whole = {(r.doc_id, r.item_id) for r in found.where("common = 1").collect()}
    assert {(i, i) for i, _ in items} <= whole


def test_common_subsequence():
    assert common_subsequence(list("abcbdab"), list("bdcaba")) == 4
    assert common_subsequence([], [1]) == common_subsequence([1], []) == 0
