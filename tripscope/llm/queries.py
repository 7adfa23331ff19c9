"""Runnable jobs over a data folder, one function of ``(spark, data_dir)`` each.

The folder holds ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url) as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.decontamination import find_leaks
from tripscope.llm.labelled import in_fold, with_good_label
from tripscope.llm.language_model import fit_language_model, score_texts
from tripscope.llm.mixing import mix_documents
from tripscope.llm.near_duplicates import group_near_duplicates
from tripscope.llm.quality_classifier import fit_quality_model, score_quality
from tripscope.llm.quality_rules import log_ratios, score_documents
from tripscope.llm.secrets import BASE_RULES, describe_spans, find_secrets
from tripscope.llm.sharding import assign_shards
from tripscope.llm.substring_dedup import remove_repeats
from tripscope.llm.url_rules import judge_urls
from tripscope.session import table_path

#: Host, path prefix and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Score from which a document counts as good.
GOOD_QUALITY = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = fit_quality_model(documents.where(~held_out), labels.where(~held_out))
    predicted = (F.col("score") >= GOOD_QUALITY).cast("int")
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document, and whether the quality rules keep it."""
    documents = _table(spark, data_dir, "documents")
    trusted = with_good_label(documents, _table(spark, data_dir, "labels"))
    return score_documents(documents, log_ratios(trusted, documents))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of the ids is held out from learning."""
    documents = _table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scored = score_texts(documents, fit_language_model(documents.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of what is left."""
    left = remove_repeats(_table(spark, data_dir, "documents"), words=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, in mix order."""
    mixed = mix_documents(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "finish_time").orderBy("finish_time")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of credentials in every document, with counts of the three basic kinds."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))

    def count(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(BASE_RULES)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(describe_spans(base), 256).alias("base_sha256"),
        describe_spans(F.col("secrets")).alias("spans"),
    )


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with the words they share."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs."""
    return group_near_duplicates(_table(spark, data_dir, "documents"), words=2, percent=80)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether host and path rules allow or block every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages"), rules)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    documents = _table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    placed = assign_shards(documents.select("doc_id", "text", checksum.alias("text_crc32")))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
