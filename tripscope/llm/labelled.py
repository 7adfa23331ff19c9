"""Pick labelled and unlabelled documents for fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1_000_000


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` fixed groups by the CRC-32 of its id as text.

    A missing id belongs to the group, so that held-out folds never lose it to training.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(True))


def _share(part: float, *key: str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(_PARTS)) < int(part * _PARTS)


def sample_labelled(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` documents with their ``quality`` label, or all if there are fewer.

    Ids are drawn by hash before the join, so only the drawn texts are
    shuffled. An id with several labels takes the lowest; missing labels and
    ids are left out.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    part = min(1.0, limit / max(labels.count(), 1))
    drawn = labels.where(_share(part, "doc_id")).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return documents.select("doc_id", "text").where(_share(part, "doc_id")).join(drawn, "doc_id")


def with_good_label(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents with the ``quality`` label 1. An id with several labels takes the lowest.

    ``documents`` is read straight from Parquet files. Texts aren't shuffled:
    ids meet their labels without them, and every task then gets one bit per
    row of the files, which says whether the row has a good label.
    """
    lowest = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    row = F.col("_metadata.row_index")
    file, block = F.col("_metadata.file_path"), F.bitmap_bucket_number(row)
    bit = F.bitmap_bit_position(row).alias("bit")

    ids = documents.select("doc_id", file.alias("good_file"), block.alias("good_block"), bit)
    good = ids.join(lowest.where("quality = 1"), "doc_id", "left_semi").drop("doc_id")
    # Gathered by block first, as every task of the join holds rows of every block.
    blocks = good.repartition("good_file", "good_block").groupBy("good_file", "good_block")
    flags = blocks.agg(F.bitmap_construct_agg("bit").alias("flags"))

    placed = documents.select("doc_id", "text", file.alias("file"), block.alias("block"), bit)
    is_good = F.expr(
        "file = good_file and block = good_block"
        " and getbit(int(conv(hex(substring(flags, int(bit div 8) + 1, 1)), 16, 10)), int(bit % 8)) = 1"
    )
    return placed.join(F.broadcast(flags), is_good, "left_semi").select("doc_id", "text")


def sample_documents(documents: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` documents drawn by hash, or all if there are fewer.

    The hash covers the text too, so that rows without an id are not drawn together.
    """
    part = min(1.0, limit / max(documents.count(), 1))
    return documents.select("doc_id", "text").where(_share(part, "doc_id", "text"))
