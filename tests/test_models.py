"""Surcharge model and pickup hotspots: exact parts against SQL, learned
parts against their quality bars and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from oracle_check import assert_same_rows
from tripscope.operators import hotspots, surcharge_model
from tripscope.plans import models, zones
from tripscope.plans.reports import read_trips


def test_features_match_sql(spark, odd_dir):
    assert_same_rows(models.surcharge_features(spark, odd_dir), odd_dir, surcharge_model.SURCHARGE_FEATURES_SQL)


def test_split_matches_sql_and_laws(spark, medium_dir):
    split = models.surcharge_train_test_split(spark, medium_dir)
    assert_same_rows(split, medium_dir, surcharge_model.SURCHARGE_TRAIN_TEST_SPLIT_SQL)
    share = split.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.15 < share < 0.25
    # Equal keys land on the same side, whatever the partitioning.
    again = surcharge_model.train_test_split(read_trips(spark, medium_dir).repartition(3))
    sides = again.groupBy(*surcharge_model.JOIN_KEYS).agg(F.countDistinct("is_test").alias("n"))
    assert sides.filter("n > 1").count() == 0
    assert again.filter("is_test").count() == split.filter("is_test").count()


def test_rule_matches_sql(spark, medium_dir):
    rule = models.evaluate_surcharge_rule(spark, medium_dir)
    assert_same_rows(rule, medium_dir, surcharge_model.EVALUATE_SURCHARGE_RULE_SQL)


def test_model_beats_majority_survives_reload_and_ignores_surcharge(spark, medium_dir):
    result = models.train_surcharge_model(spark, medium_dir).first()
    assert result.accuracy >= 0.80 and result.accuracy > result.majority + 0.15
    assert result.train_rows > 3 * result.test_rows
    scored = models.predict_surcharge(spark, medium_dir)
    hits = scored.filter(F.col("label") == F.col("prediction")).count()
    assert hits >= 0.8 * scored.count()

    model = surcharge_model.load_surcharge_model(models.model_path(spark, medium_dir))
    trips = read_trips(spark, medium_dir)
    examples = surcharge_model.surcharge_features(trips, keep=surcharge_model.JOIN_KEYS)
    examples = examples.dropna(subset=surcharge_model.FEATURES)
    first = model.transform(examples).select("prediction").collect()
    altered = surcharge_model.surcharge_features(
        trips.withColumn("surcharge", F.lit(None).cast("decimal(12,2)")), keep=surcharge_model.JOIN_KEYS
    ).dropna(subset=surcharge_model.FEATURES)
    assert model.transform(altered).select("prediction").collect() == first
    assert "surcharge" not in examples.columns


def test_feature_sets_ranked(spark, medium_dir):
    acc = {r.feature_set: r.accuracy for r in models.compare_surcharge_feature_sets(spark, medium_dir).collect()}
    assert set(acc) == {"vendor", "place", "time", "place_time", "all"}
    for good in ("time", "place_time", "all"):
        assert acc[good] >= 0.80
        assert acc[good] >= max(acc["vendor"], acc["place"]) + 0.10


def _assert_fixed_point(result, points):
    assert [r.cluster for r in result] == list(range(8))
    centers = [(r.center_lon, r.center_lat) for r in result]
    assert centers == sorted(centers)
    assert sum(r.trips for r in result) == len(points)
    sums = [[0.0, 0.0, 0] for _ in centers]
    for x, y in points:
        d = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in centers]
        i = d.index(min(d))
        sums[i][0] += x
        sums[i][1] += y
        sums[i][2] += 1
    for r, (sx, sy, n) in zip(result, sums):
        assert n == r.trips > 0
        assert math.isclose(sx / n, r.center_lon, abs_tol=1e-6) and math.isclose(sy / n, r.center_lat, abs_tol=1e-6)


def test_hotspots_are_a_fixed_point(spark, medium_dir):
    result = models.pickup_hotspots(spark, medium_dir).orderBy("cluster").collect()
    points = [(r.lon, r.lat) for r in hotspots.pickup_points(read_trips(spark, medium_dir)).collect()]
    _assert_fixed_point(result, points)


def test_hotspots_sum_up_far_fewer_cells_than_points(spark, monkeypatch):
    # Made-up pickups, all close to some border between clusters.
    trips = spark.range(0, 200_000, 1, 4).select(
        (F.rand(1) * 0.04 - 74.0).alias("pickup_lon"), (F.rand(2) * 0.04 + 40.7).alias("pickup_lat")
    ).localCheckpoint()
    cells, keep = [], hotspots._Cells._set
    monkeypatch.setattr(hotspots._Cells, "_set", lambda self, rows: (cells.append(len(rows)), keep(self, rows)))
    result = hotspots.pickup_hotspots(trips).orderBy("cluster").collect()
    _assert_fixed_point(result, [tuple(r) for r in trips.collect()])
    assert max(cells) < 50_000


def test_hotspots_raise_an_error_when_they_do_not_settle(spark, small_dir, monkeypatch):
    monkeypatch.setattr(hotspots, "MAX_PASSES", 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        models.pickup_hotspots(spark, small_dir)


def test_trained_model_evaluation_agrees_with_training(spark, medium_dir):
    row = models.evaluate_surcharge_model(spark, medium_dir).first()
    assert row.tp + row.fn == row.positives
    assert row.tp + row.fp + row.tn + row.fn == row.test_rows
    assert row.accuracy >= max(0.8, max(row.positives, row.test_rows - row.positives) / row.test_rows + 0.15)
    scored = models.predict_surcharge(spark, medium_dir).filter(surcharge_model.is_test_row())
    metrics = MulticlassClassificationEvaluator(predictionCol="prediction", labelCol="label", metricLabel=1.0)
    for metric, value in (("accuracy", row.accuracy), ("precisionByLabel", row.precision), ("recallByLabel", row.recall)):
        assert math.isclose(metrics.setMetricName(metric).evaluate(scored), value)


def test_frames_outlive_later_runs(spark, small_dir):
    first = zones.assign_trip_zones(spark, small_dir)
    scored = models.predict_surcharge(spark, small_dir)
    zones.zone_enriched_reports(spark, small_dir).collect()
    zones.assign_trip_zones(spark, small_dir)
    models.train_surcharge_model(spark, small_dir).collect()
    assert first.count() == read_trips(spark, small_dir).count()
    assert scored.count() > 0
