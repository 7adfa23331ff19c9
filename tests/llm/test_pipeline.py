"""The corpus pipeline keeps clean documents and drops, masks and mixes the others."""

from __future__ import annotations

import os

import corpus_pipeline


def test_every_stage_returns_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.columns[: len(columns)] == columns, name
        path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "pipeline-test", name)
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        assert name == "source mix" or n // 3 < docs.count() <= n, name
    assert docs.where("taken > size").isEmpty()


def test_one_copy_stays_whatever_the_ids(spark):
    # Texts made up for the test.
    one, two = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    rows = [(3, one), (3, one), (None, one), (5, one), (None, two), (None, two), (None, ""), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (None, two), (None, ""), (7, None)], key=str)


def test_stages_take_odd_rows(spark, odd_documents, no_documents, small_dir):
    item = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).where("length(text) > 60").first().text
    # Documents without an id and with repeated ids, made up for the test; two hold a benchmark item, one a credential.
    rows = [(None, f"so {item} end", "a"), (None, "harmless text", "a"), (3, f"x {item}", None), (3, "password=abcdefgh", None)]
    rows += [(3, "password=abcdefgh", None), (None, None, "a"), (7, "", "b")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, secrets int, others int")

    def texts(found):
        return sorted((r.doc_id or -1, r.text or "") for r in found.collect())

    clean = texts(docs.where("text is null or not contains(text, ' so ')"))
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, small_dir)
    assert texts(left) == [t for t in clean if item not in t[1]]
    masked = corpus_pipeline.redact(spark, docs, small_dir)
    assert masked.columns == docs.columns and masked.where("secrets != 1 or others != 2").isEmpty()
    assert texts(masked).count((3, "[secret]")) == 2 and masked.count() == len(rows)
    mixed = corpus_pipeline.mix_sources(spark, docs, small_dir)
    assert mixed.columns[: len(docs.columns)] == docs.columns and {r.text for r in mixed.collect()} <= {r[1] for r in rows}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, small_dir).count() == 0, name
        assert name == "source mix" or stage(spark, odd_documents, small_dir).columns == odd_documents.columns, name
