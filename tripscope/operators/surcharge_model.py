"""Surcharge prediction: features, a reproducible split, a logistic model.

The label is 1 when the trip carries a positive surcharge. Features are the
vendor flag, the pickup point and calendar parts of the pickup time; the
surcharge (and the fare amounts it is part of) is never a feature. Surcharges
follow the clock and wrap around midnight, which a linear hour term cannot
express, so the hour enters the model one-hot encoded.

The model is a ``pyspark.ml`` pipeline fitted by distributed L-BFGS; rows
are split by a hash of their join key, so the split depends neither on
partitioning nor on row order, and equal keys land on the same side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import calendar_columns
from tripscope.functions.measures import share
from tripscope.schema import JOIN_KEYS
from tripscope.sources.versions import new_version, newest_version, publish_version

FEATURES = ["vendor_vts", "pickup_lon", "pickup_lat", "hour", "day", "month", "week"]
CATEGORICAL = {"hour"}
DEFAULT_SEED = 25
DEFAULT_TEST_SHARE = 0.2
DEFAULT_MAX_ITER = 10

# Candidate feature sets compared by test accuracy.
FEATURE_SETS = {
    "vendor": ["vendor_vts"],
    "place": ["pickup_lon", "pickup_lat"],
    "time": ["hour", "day", "month", "week"],
    "place_time": ["pickup_lon", "pickup_lat", "hour", "day", "month", "week"],
    "all": FEATURES,
}


def surcharge_label() -> Column:
    """1.0 when surcharge > 0, else 0.0 (NULL surcharge included)."""
    return F.when(F.col("surcharge") > 0, 1.0).otherwise(0.0)


def surcharge_features(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(label, vendor_vts, pickup_lon, pickup_lat, hour, day, month, week)``
    per trip, plus the ``keep`` columns in front."""
    return trips.select(
        *keep,
        surcharge_label().alias("label"),
        F.when(F.col("vendor") == "VTS", 1).otherwise(0).alias("vendor_vts"),
        "pickup_lon",
        "pickup_lat",
        *calendar_columns(["hour", "day", "month", "week"]),
    )


def is_test_row(seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE) -> Column:
    """True for test rows: the first 8 hex digits of the MD5 of
    ``'<seed>|car_id|driver_id|vendor|pickup_ts'``, as an unsigned number,
    modulo 100 fall below ``test_share * 100``."""
    text = F.concat_ws(
        "|",
        F.lit(str(seed)),
        F.col("car_id").cast("string"),
        F.col("driver_id").cast("string"),
        F.col("vendor"),
        # The cast has no time zone, unlike date_format; fractions of a second are cut off.
        F.left(F.col("pickup_ts").cast("string"), F.lit(19)),
    )
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 100
    return bucket < F.lit(int(round(test_share * 100)))


def train_test_split(trips: DataFrame, seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE) -> DataFrame:
    """Each row's join key with ``is_test``."""
    return trips.select(*JOIN_KEYS, is_test_row(seed, test_share).alias("is_test"))


def labelled_examples(trips: DataFrame, seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE) -> DataFrame:
    """Features with the join key and ``is_test``; rows with a NULL feature dropped."""
    marked = trips.withColumn("is_test", is_test_row(seed, test_share))
    examples = surcharge_features(marked, keep=[*JOIN_KEYS, "is_test"])
    return examples.dropna(subset=FEATURES)


def surcharge_pipeline(features: Sequence[str] = FEATURES, max_iter: int = DEFAULT_MAX_ITER) -> Pipeline:
    """One-hot encode the categorical features, assemble, logistic regression."""
    stages = []
    inputs = []
    for name in features:
        if name in CATEGORICAL:
            stages.append(
                OneHotEncoder(inputCol=name, outputCol=f"{name}_onehot", dropLast=False, handleInvalid="keep")
            )
            inputs.append(f"{name}_onehot")
        else:
            inputs.append(name)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, family="binomial"))
    return Pipeline(stages=stages)


def train_surcharge_model(
    train: DataFrame, features: Sequence[str] = FEATURES, max_iter: int = DEFAULT_MAX_ITER
) -> PipelineModel:
    return surcharge_pipeline(features, max_iter).fit(train)


def persist_surcharge_model(model: PipelineModel, path: str) -> None:
    """Save the model as the newest version under ``path``."""
    target = new_version(path)
    model.save(target)
    publish_version(SparkSession.active(), path, target)


def load_surcharge_model(path: str) -> PipelineModel | None:
    """The newest model saved under ``path``, or None if there is none yet."""
    target = newest_version(SparkSession.active(), path)
    return PipelineModel.load(target) if target else None


def predict_surcharge(model: PipelineModel, examples: DataFrame, keep: Sequence[str] = JOIN_KEYS) -> DataFrame:
    """``(*keep, label, prediction)`` for every example."""
    return model.transform(examples).select(*keep, "label", "prediction")


def accuracy_and_majority(scored: DataFrame) -> DataFrame:
    """``(rows, accuracy, majority)`` of scored rows in one pass."""
    counted = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("hits"),
        F.count_if(F.col("label") == 1.0).alias("positives"),
    )
    return counted.select(
        "rows",
        share(F.col("hits"), F.col("rows")).alias("accuracy"),
        share(F.greatest(F.col("positives"), F.col("rows") - F.col("positives")), F.col("rows")).alias("majority"),
    )


def confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(tp, fp, tn, fn, accuracy, precision, recall, f1)`` with 1 as the
    positive class; a ratio with a zero denominator is NULL."""
    lab, pred = F.col(label) == 1, F.col(prediction) == 1
    counts = scored.agg(
        F.count_if(lab & pred).alias("tp"),
        F.count_if(~lab & pred).alias("fp"),
        F.count_if(~lab & ~pred).alias("tn"),
        F.count_if(lab & ~pred).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        "tp",
        "fp",
        "tn",
        "fn",
        share(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        share(tp, tp + fp).alias("precision"),
        share(tp, tp + fn).alias("recall"),
        share(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def time_of_day_rule() -> Column:
    """The fixed baseline: surcharged when picked up at 16:00 or later or before 06:00."""
    h = F.hour("pickup_ts")
    return F.when((h >= 16) | (h < 6), 1.0).otherwise(0.0)


def evaluate_surcharge_rule(
    trips: DataFrame, seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE
) -> DataFrame:
    """Confusion counts and ratios of :func:`time_of_day_rule` on the test rows."""
    test = trips.filter(is_test_row(seed, test_share)).select(
        surcharge_label().alias("label"), time_of_day_rule().alias("prediction")
    )
    return confusion(test)


def compare_feature_sets(
    examples: DataFrame,
    candidates: dict[str, Sequence[str]] | None = None,
    max_iter: int = DEFAULT_MAX_ITER,
) -> DataFrame:
    """``(feature_set, accuracy)``: each candidate trained on the same
    training rows and scored on the same test rows. The examples are kept
    for the comparison, since every candidate reads them twice."""
    candidates = candidates or FEATURE_SETS
    spark = examples.sparkSession
    kept = examples.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = kept.filter(~F.col("is_test"))
        test = kept.filter(F.col("is_test"))
        results = []
        for name, features in candidates.items():
            model = train_surcharge_model(train, features, max_iter)
            acc = accuracy_and_majority(model.transform(test).select("label", "prediction")).first()["accuracy"]
            results.append((name, acc))
    finally:
        kept.unpersist()
    return spark.createDataFrame(results, "feature_set string, accuracy double")


SURCHARGE_FEATURES_SQL = """
SELECT CASE WHEN surcharge > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
       (CASE WHEN vendor = 'VTS' THEN 1 ELSE 0 END)::INT AS vendor_vts,
       pickup_lon, pickup_lat, hour(pickup_ts)::INT AS hour, day(pickup_ts)::INT AS day,
       month(pickup_ts)::INT AS month, weekofyear(pickup_ts)::INT AS week
FROM trips
"""

_TEST_ROW_SQL = """(('0x' || substr(md5(concat_ws('|', '25', car_id::VARCHAR, driver_id::VARCHAR, vendor,
        strftime(pickup_ts, '%Y-%m-%d %H:%M:%S'))), 1, 8))::UBIGINT % 100) < 20"""

SURCHARGE_TRAIN_TEST_SPLIT_SQL = f"""
SELECT car_id, driver_id, vendor, pickup_ts, {_TEST_ROW_SQL} AS is_test FROM trips
"""

EVALUATE_SURCHARGE_RULE_SQL = f"""
WITH scored AS (
  SELECT CASE WHEN surcharge > 0 THEN 1 ELSE 0 END AS label,
         CASE WHEN hour(pickup_ts) >= 16 OR hour(pickup_ts) < 6 THEN 1 ELSE 0 END AS prediction
  FROM trips WHERE {_TEST_ROW_SQL}
), counts AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored
)
SELECT tp, fp, tn, fn,
       (tp + tn)::DOUBLE / nullif(tp + fp + tn + fn, 0) AS accuracy,
       tp::DOUBLE / nullif(tp + fp, 0) AS precision,
       tp::DOUBLE / nullif(tp + fn, 0) AS recall,
       (2 * tp)::DOUBLE / nullif(2 * tp + fp + fn, 0) AS f1
FROM counts
"""
