"""Prepare a training corpus: filter, deduplicate, decontaminate, redact and mix documents.

``STAGES`` lists the stages by name, in order. Each takes ``(spark, docs,
sf_dir)``, where ``sf_dir`` holds the tables ``labels`` and ``benchmark``, and
returns documents with the same columns; the last adds those of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.decontamination import find_leaks
from tripscope.llm.lineage import stored
from tripscope.llm.mixing import in_mix_order, mix_documents
from tripscope.llm.near_duplicates import group_near_duplicates
from tripscope.llm.quality_classifier import fit_quality_model, keep_good
from tripscope.llm.secrets import find_secrets, redact_secrets
from tripscope.session import table_path

#: Quality score below which a document is dropped.
MIN_QUALITY = 0.3


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Each row is judged by its own text, a missing one as an empty text.
    """
    model = fit_quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return keep_good(docs, model, MIN_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles.

    Rows are told apart by a number of their own, as ids may repeat or be
    missing. The row with the smallest id stays.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    numbered = rows.select(F.col("_row").alias("doc_id"), "text")
    groups = group_near_duplicates(numbered, words=5, percent=80).select(F.col("doc_id").alias("_row"), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(smallest.alias("row"))
    return rows.join(kept.select("row._row"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Rows are told apart by their text, as ids may repeat or be missing. Missing
    and empty texts hold no item and stay.
    """
    key = F.xxhash64("text")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select(F.col("doc_id").alias("_leaked")).distinct(), key == F.col("_leaked"), "left_anti")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; no document is dropped.

    Rows may repeat, and ids be missing. A missing or empty text stays as it is.
    ``n_chars`` follows the masked text. Other columns pass through, whatever their names.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(*others).alias("others") if others else F.lit(None).alias("others"))
    clean = redact_secrets(find_secrets(packed)).select("doc_id", "text", *[F.col(f"others.`{c}`").alias(c) for c in others])
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", n_chars)
    return clean.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix in order: sources at their weights, small ones repeated at most twice.

    Repeated rows count one by one, rows without a source form one of their own,
    and missing or empty texts are left out, as they hold no words.
    """
    return in_mix_order(mix_documents(docs))


STAGES = [
    ("quality classifier", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the stored result of the one before."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
