"""Model jobs over a data folder: surcharge prediction and pickup hotspots.

The surcharge model is saved under ``<output dir>/models/surcharge/<input
tag>``; scoring reloads it from there (training it first if none exists).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import hotspots, surcharge_model
from tripscope.plans.reports import read_trips
from tripscope.schema import JOIN_KEYS
from tripscope.session import output_path, source_tag


def model_path(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "models", "surcharge", source_tag(data_dir))


def surcharge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge_model.surcharge_features(read_trips(spark, data_dir))


def surcharge_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge_model.train_test_split(read_trips(spark, data_dir))


def train_surcharge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training rows, save the model (replacing an older one) and
    report ``(train_rows, test_rows, accuracy, majority)`` on the test rows.

    The examples are read from the trip table once and kept for the job: the
    encoder, the optimizer, the counts and the scoring all reuse them.
    """
    examples = surcharge_model.labelled_examples(read_trips(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = examples.filter(~F.col("is_test"))
        test = examples.filter(F.col("is_test"))
        model = surcharge_model.train_surcharge_model(train)
        surcharge_model.persist_surcharge_model(model, model_path(spark, data_dir))
        train_rows = train.count()
        scored = surcharge_model.accuracy_and_majority(model.transform(test).select("label", "prediction")).first()
    finally:
        examples.unpersist()
    return spark.createDataFrame(
        [(train_rows, scored["rows"], scored["accuracy"], scored["majority"])],
        "train_rows bigint, test_rows bigint, accuracy double, majority double",
    )


def _saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The newest saved model; one is trained and saved first when there is none yet."""
    path = model_path(spark, data_dir)
    model = surcharge_model.load_surcharge_model(path)
    if model is None:
        train_surcharge_model(spark, data_dir).collect()
        model = surcharge_model.load_surcharge_model(path)
    return model


def predict_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with all features present, scored by the saved model:
    ``(car_id, driver_id, vendor, pickup_ts, label, prediction)``."""
    model = _saved_model(spark, data_dir)
    examples = surcharge_model.surcharge_features(read_trips(spark, data_dir), keep=JOIN_KEYS).dropna(
        subset=surcharge_model.FEATURES
    )
    return surcharge_model.predict_surcharge(model, examples)


def evaluate_surcharge_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge_model.evaluate_surcharge_rule(read_trips(spark, data_dir))


def evaluate_surcharge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and ratios of the saved model on the test rows."""
    examples = surcharge_model.labelled_examples(read_trips(spark, data_dir)).filter("is_test")
    scored = surcharge_model.confusion(_saved_model(spark, data_dir).transform(examples).select("label", "prediction"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return scored.select((tp + fp + tn + fn).alias("test_rows"), (tp + fn).alias("positives"), *scored.columns)


def compare_surcharge_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge_model.compare_feature_sets(surcharge_model.labelled_examples(read_trips(spark, data_dir)))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.pickup_hotspots(read_trips(spark, data_dir))
