"""Mixing, secrets, URL rules and quotations."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripscope.llm import secrets, url_rules
from tripscope.llm.labelled import sample_documents
from tripscope.llm.mixing import in_mix_order, mix_documents
from tripscope.llm.quotations import link_quotations
from tripscope.llm.secrets import ASSIGN, HEX, describe_spans, find_secrets, redact_secrets, trigram_query
from tripscope.llm.url_rules import judge_urls


def test_mix_reaches_each_target(odd_documents, no_documents):
    rows = mix_documents(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    # Shares by weight, with what exceeds two passes handed to the others.
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3]))
    left, expected, open_ = 1.5 * sum(sizes.values()), {}, set(sizes)
    while True:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if 2 * sizes[s] < level * weights[s]}
        expected |= {s: 2 * sizes[s] for s in full} | {s: level * weights[s] for s in open_ - full}
        if not full:
            break
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    for source in sizes:
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - expected[source]) <= 1
    order = in_mix_order(mix_documents(odd_documents)).collect()
    assert sum(r.taken for r in order) == sum(taken.values())
    assert [r.finish_time for r in order] == sorted(r.finish_time for r in order)
    assert mix_documents(no_documents).count() == 0


def test_copies_of_a_row_are_taken_one_by_one(spark):
    rows = [(1, "a b c d e", "x")] * 300 + [(i, "a b c d e", "y") for i in range(700)] + [(None, "a b", None)] * 50
    mixed = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 1


def test_rows_without_an_id_spread_like_others(spark):
    ids = F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id")
    documents = spark.range(2000).select(ids, F.concat(F.lit("text "), "id").alias("text"), F.lit("a").alias("source"))
    assert sample_documents(documents, 200).count() < 400
    order = [r.doc_id is None for r in mix_documents(documents).orderBy("finish_time").collect()]
    assert sum(a != b for a, b in zip(order, order[1:])) > 800


def test_secrets_are_found_where_they_stand(spark, odd_documents, no_documents):
    # Credentials made up for the test.
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [
        f'é👍 Password = "abc.def" then {key}!',
        f"api_key:{digits} secret=token = abcdefgh",
        "token=short passwd: x AKIAQ7 0123abc",
        None,
        "",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_secrets(documents)
    spans = {r.doc_id: r.s for r in found.select("doc_id", describe_spans(F.col("secrets")).alias("s")).collect()}
    at = texts[0].index(key)
    assert spans[0] == f"assign:3:22,access:{at}:{at + 20}"
    assert spans[1] == "assign:0:40,hex:8:40"
    assert spans[2] == spans[3] == spans[4] == ""
    clean = {r.doc_id: r.text for r in redact_secrets(found).collect()}
    assert clean[0] == 'é👍 [secret]" then [secret]!'
    assert clean[1] == "[secret] secret=token = abcdefgh"
    assert (clean[2], clean[3], clean[4]) == tuple(texts[2:])
    assert find_secrets(odd_documents).where(F.size("secrets") > 0).isEmpty()
    assert find_secrets(no_documents).count() == 0


def test_secrets_equal_a_direct_search(spark, monkeypatch):
    # Texts made up for the test, from pieces of the rules.
    monkeypatch.setattr(secrets, "BLOCK_MATCHES", 3)
    draw = random.Random(2)
    pieces = ["password", "Secret", "=", ": ", '"', "AKIA", "Q7" * 9, "0123456789abcdef" * 2, "abcdef", " ", "é👍", "api_key=", "-"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(300)]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    clean = {r.doc_id: r.text for r in redact_secrets(found).collect()}
    for r in found.collect():
        spans = []
        for rank, rule in enumerate(secrets.BASE_RULES + secrets.MORE_RULES):
            matches = re.finditer(rule.pattern, texts[r.doc_id])
            spans += [(m.start(), rank, m.end(), rule.kind) for m in matches if len(m[rule.group]) >= rule.min_length]
        assert [tuple(s) for s in r.secrets] == sorted(spans)
        masked, at = "", 0
        for start, _, end, _ in sorted(spans):
            if start >= at:
                masked += texts[r.doc_id][at:start] + "[secret]"
            at = max(at, end)
        assert clean[r.doc_id] == masked + texts[r.doc_id][at:]


def test_very_long_texts_are_searched(spark):
    # Texts made up for the test: many capitals after the start of a key, and a long list of hashes.
    hashes = " ".join(f"{i:032x}" for i in range(20_000))
    texts = ["private key----- -----BEGIN " + "A " * 100_000, hashes, "eyJ" * 50_000]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    clean = {r.doc_id: (r.n, r.text) for r in redact_secrets(found.withColumn("n", F.size("secrets"))).collect()}
    assert clean == {0: (0, texts[0]), 1: (20_000, " ".join(["[secret]"] * 20_000)), 2: (0, texts[2])}


def test_trigram_queries():
    assert trigram_query(HEX.pattern) == []
    assert frozenset({"tok", "oke", "ken"}) in trigram_query(ASSIGN.pattern)
    assert trigram_query("ab[cd]e.*xy") == [frozenset({"abc", "bce"}), frozenset({"abd", "bde"})]


def test_longest_url_rule_wins(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("b.example.org", "/", "block"), ("com", "/de/", "block")]
    urls = {
        "http://Example.ORG/es/1?x": ("example.org/es/", "block"),
        "https://a.example.org/en": ("org/", "allow"),
        "https://x.b.example.org/es/": ("example.org/es/", "block"),
        "https://b.example.org/": ("b.example.org/", "block"),
        "https://notexample.org/es/": ("org/", "allow"),
        "https://example-x.org/es/": ("org/", "allow"),
        "http://org": (None, "allow"),
        "http://a.com/fr/": (None, "allow"),
        "http://a.com/de/#z": ("com/de/", "block"),
        "nothing": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, table).collect()}
    assert found == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in judge_urls(pages, table.limit(0), "block").collect()} == {"block"}


def test_url_rules_hold_in_every_sweep(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "SWEEP_ROWS", 1)
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("b.a.org", "/x/y", "allow")]
    hosts, paths = ["org", "a.org", "b.a.org", "c.b.a.org", "a.com"], ["", "/", "/x", "/x/y", "/z"]
    urls = [(i, f"https://{hosts[i % 5]}{paths[i // 5 % 5]}") for i in range(1500)]
    judged = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    found = {r.page_id: r.rule for r in judged.collect()}
    for i, _ in urls:
        host, path = hosts[i % 5], paths[i // 5 % 5]
        fits = [h + p for h, p, _ in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert found[i] == max(fits, key=len, default=None)


def test_quotations_rebuild_conversations(spark):
    # Messages made up for the test.
    texts = {
        1: "Shall we meet?",
        2: "> shall   we meet?\nYes, at noon.",
        3: "On Monday, someone wrote:\n> Yes, at noon.\n>> Shall we meet?\nFine.\nSee you.",
        4: "> Lost message\n> > Shall we meet?\nWhat?",
        5: "Shall we meet?",
        6: "> never seen\nAlone.",
        7: None,
        8: "> Fine.\n> See you.",
    }
    messages = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "message_id long, text string, depth int")
    rows = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in link_quotations(messages).collect()}
    assert rows == {
        1: (1, 0, None, "Shall we meet?"),
        2: (1, 1, 1, "Yes, at noon."),
        3: (1, 2, 2, "Fine.\nSee you."),
        4: (1, 1, 1, "What?"),
        5: (5, 0, None, "Shall we meet?"),
        6: (6, 0, None, "Alone."),
        7: (7, 0, None, ""),
        8: (1, 3, 3, ""),
    }
    assert link_quotations(messages.limit(0)).count() == 0


def test_quotations_tell_equal_messages_apart(spark):
    # Messages made up for the test: a conversation and its copy, then answers that only their quotations tell apart.
    talk = ["Hi!", "> Hi!\nHello.", "> Hello.\n>> Hi!\nBye."]
    texts = {start + i: text for start in (1, 11) for i, text in enumerate(talk)} | {
        20: "Milk?",
        21: "Tea?",
        22: "Coffee?",
        23: "> Tea?\nYes.",
        24: "> Coffee?\nYes.",
        25: "> Yes.\n>> Tea?\nGood.",
        26: "> Yes.\n>> Milk?\nThe answer is lost.",
        27: "> Yes.\n>> Cof\nThe question is cut.",
    }
    parents = {1: None, 2: 1, 3: 2, 11: None, 12: 11, 13: 12, 20: None, 21: None, 22: None, 23: 21, 24: 22, 25: 23, 26: 20, 27: 24}
    messages = spark.createDataFrame(list(texts.items()), "message_id long, text string")
    assert {r.message_id: r.parent_id for r in link_quotations(messages).collect()} == parents


def test_common_messages_are_found_across_ranges(spark):
    # Messages made up for the test: every second one answers the same greeting before it.
    text = F.when(F.col("id") % 2 == 0, F.lit("Hi!")).otherwise(F.concat(F.lit("> Hi!\nHello "), "id"))
    rows = link_quotations(spark.range(3000).select(F.col("id").alias("message_id"), text.alias("text"))).collect()
    assert {r.message_id: r.parent_id for r in rows} == {i: i - 1 if i % 2 else None for i in range(3000)}
