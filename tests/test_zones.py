"""Zone polygons and point-in-polygon assignment, checked against a direct
Python ray-crossing over every (point, polygon) pair."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle_check import assert_same_rows
from tripscope.operators import zones
from tripscope.plans import zones as zone_jobs
from tripscope.sources.zones import READ_ZONE_POLYGONS_SQL, read_zone_geojson, zone_polygons


POINT_SCHEMA = "pickup_lon double, pickup_lat double, dropoff_lon double, dropoff_lat double"


def crossings(ring, x, y):
    n = 0
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y):
            if ax + (y - ay) * (bx - ax) / (by - ay) > x:
                n += 1
    return n


def python_zone(polys, x, y):
    """Lowest zone id whose polygons hold (x, y), with its names."""
    if x is None or y is None:
        return (None, None, None)
    best = None
    for zone_id, rings, name, borough in polys:
        if sum(crossings(r, x, y) for r in rings) % 2 == 1:
            if best is None or zone_id < best[0]:
                best = (zone_id, name, borough)
    return best or (None, None, None)


def _polygons(zone_rows):
    out = []
    for r in zone_rows:
        geom = json.loads(r.geometry)
        members = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
        for rings in members:
            out.append((r.zone_id, rings, r.neighborhood, r.borough))
    return out


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_assignment_matches_python(spark, medium_dir, odd_dir, which):
    data_dir = {"medium": medium_dir, "odd": odd_dir}[which]
    polys = _polygons(spark.read.parquet(os.path.join(data_dir, "zones.parquet")).collect())
    enriched = zone_jobs.enrich_trips(spark, data_dir)
    got = Counter(
        (r.pickup_lon, r.pickup_lat, r.pickup_zone_id, r.pickup_neighborhood, r.pickup_borough,
         r.dropoff_lon, r.dropoff_lat, r.dropoff_zone_id, r.dropoff_neighborhood, r.dropoff_borough)
        for r in enriched.collect()
    )
    want = Counter()
    for r in spark.read.parquet(os.path.join(data_dir, "trips.parquet")).select(
        "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"
    ).collect():
        want[(r.pickup_lon, r.pickup_lat, *python_zone(polys, r.pickup_lon, r.pickup_lat),
              r.dropoff_lon, r.dropoff_lat, *python_zone(polys, r.dropoff_lon, r.dropoff_lat))] += 1
    assert got == want
    assert enriched.count() == spark.read.parquet(os.path.join(data_dir, "trips.parquet")).count()


def test_polygons_rows_and_extent(spark, medium_dir):
    zt = spark.read.parquet(os.path.join(medium_dir, "zones.parquet"))
    polys = zone_polygons(zt)
    rows = polys.collect()
    assert polys.columns == [
        "zone_id", "polygon_index", "neighborhood", "borough", "rings", "min_lon", "min_lat", "max_lon", "max_lat"
    ]
    expected = _polygons(zt.collect())
    assert len(rows) == len(expected)
    for r in rows:
        outer = r.rings[0]
        assert r.min_lon == min(p[0] for p in outer) and r.max_lat == max(p[1] for p in outer)
        assert outer[0] == outer[-1]
    multi = [r for r in rows if r.polygon_index > 0]
    assert multi, "multi-polygons give more than one row"


# Made-up zones for the test: a square, a triangle, a square with a hole, and
# a zone overlapping the square; points on edges, NULL and far away.
GEOJSON = {
    "type": "FeatureCollection",
    "features": [
        {"type": "Feature", "properties": {"zone_id": 1, "neighborhood": "Square", "borough": "A"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"zone_id": 2, "neighborhood": "Right", "borough": "A"},
         "geometry": {"type": "Polygon", "coordinates": [[[1, 0], [2, 0], [2, 1], [1, 1], [1, 0]]]}},
        {"type": "Feature", "properties": {"zone_id": 3, "neighborhood": "Tri", "borough": None},
         "geometry": {"type": "MultiPolygon", "coordinates": [
             [[[3, 0], [4, 0], [3, 1], [3, 0]]],
             [[[5, 5], [7, 5], [7, 7], [5, 7], [5, 5]], [[5.5, 5.5], [6.5, 5.5], [6.5, 6.5], [5.5, 6.5], [5.5, 5.5]]],
         ]}},
        {"type": "Feature", "properties": {"zone_id": 0, "neighborhood": "Park", "borough": "B"},
         "geometry": {"type": "Polygon",
                      "coordinates": [[[0.5, 0.5], [1.5, 0.5], [1.5, 0.8], [0.5, 0.8], [0.5, 0.5]]]}},
    ],
}


def test_edges_holes_overlaps_and_odd_points(spark, scratch):
    path = os.path.join(scratch, "zones.geojson")
    with open(path, "w") as f:
        json.dump(GEOJSON, f)
    zt = read_zone_geojson(spark, path)
    grid = zones.zone_grid(zone_polygons(zt), cell_deg=0.5)
    points = [
        (1.0, 0.2, 2),    # shared edge: west edge of 2 is inside, east edge of 1 outside
        (0.0, 0.2, 1),    # west edge
        (0.2, 0.0, 1),    # south edge
        (0.2, 1.0, None),  # north edge
        (1.0, 0.6, 0),    # overlap of 0, 1 and 2: lowest id wins
        (3.2, 0.2, 3),    # triangle
        (3.9, 0.9, None),  # outside the triangle, inside its extent
        (6.0, 6.0, None),  # in the hole
        (5.2, 6.0, 3),    # in the ring around the hole
        (None, 0.5, None),
        (0.0, None, None),
        (1e300, -1e300, None),
        (-500.0, 400.0, None),
    ]
    trips = spark.createDataFrame(
        [(x, y, x, y) for x, y, _ in points], POINT_SCHEMA
    )
    got = zones.assign_trip_zones(trips, grid).collect()
    assert len(got) == len(points)
    by_point = {(r.pickup_lon, r.pickup_lat): r for r in got}
    for x, y, zone in points:
        r = by_point[(x, y)]
        assert r.pickup_zone_id == zone and r.dropoff_zone_id == zone, (x, y)
    assert by_point[(3.2, 0.2)].pickup_borough is None and by_point[(3.2, 0.2)].pickup_neighborhood == "Tri"


def test_large_cell_table_is_not_broadcast(spark, scratch):
    path = os.path.join(scratch, "zones-big.geojson")
    with open(path, "w") as f:
        json.dump(GEOJSON, f)
    polys = zone_polygons(read_zone_geojson(spark, path))
    grid = zones.zone_grid(polys, cell_deg=0.5, max_points=10)
    assert not grid.broadcast
    trips = spark.createDataFrame([(1.0, 0.2, 1.0, 0.2)], POINT_SCHEMA)
    assert zones.assign_trip_zones(trips, grid).first().pickup_zone_id == 2


def test_zone_summaries_cover_every_trip(spark, medium_dir):
    n = spark.read.parquet(os.path.join(medium_dir, "trips.parquet")).count()
    for report in (zone_jobs.pickup_neighborhood_summary, zone_jobs.dropoff_borough_summary,
                   zone_jobs.borough_flows, zone_jobs.zone_hourly_pickups):
        df = report(spark, medium_dir)
        assert df.agg(F.sum("trips")).first()[0] == n


@pytest.mark.parametrize(
    "name, sql",
    [
        ("pickup_neighborhood_summary", zones.PICKUP_NEIGHBORHOOD_SUMMARY_SQL),
        ("dropoff_borough_summary", zones.DROPOFF_BOROUGH_SUMMARY_SQL),
        ("pickup_borough_summary", zones.PICKUP_BOROUGH_SUMMARY_SQL),
        ("dropoff_neighborhood_summary", zones.DROPOFF_NEIGHBORHOOD_SUMMARY_SQL),
        ("borough_flows", zones.BOROUGH_FLOWS_SQL),
        ("zone_hourly_pickups", zones.ZONE_HOURLY_PICKUPS_SQL),
        ("zone_speed_summary", zones.ZONE_SPEED_SUMMARY_SQL),
    ],
)
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_zone_reports_match_sql(spark, medium_dir, odd_dir, which, name, sql):
    data_dir = {"medium": medium_dir, "odd": odd_dir}[which]
    assert_same_rows(getattr(zone_jobs, name)(spark, data_dir), data_dir, sql)


def test_cell_size_coarsens_to_fit_the_broadcast_budget():
    extents = [(0.0, 0.0, 1.0, 1.0, 100)]
    assert zones.choose_cell_deg(extents, 10**12) == zones.FINEST_CELL_DEG
    # 0.32-degree cells: 4 x 4 cells of 100 points each fit 1,600; 0.16 would need 4,900.
    assert zones.choose_cell_deg(extents, 1600) == zones.FINEST_CELL_DEG * 2**7


def test_many_vertex_polygons_match_python(spark, scratch):
    import math as _math
    import random

    # Made-up zones for the test: a 720-vertex ring with a 360-vertex hole,
    # and a star that overlaps it.
    ring = [[0.5 + 0.4 * _math.cos(t * _math.pi / 360), 0.5 + 0.3 * _math.sin(t * _math.pi / 360)] for t in range(720)]
    hole = [[0.5 + 0.1 * _math.cos(t * _math.pi / 180), 0.5 + 0.1 * _math.sin(t * _math.pi / 180)] for t in range(360)]
    star = [[0.8 + (0.2 if t % 2 else 0.08) * _math.cos(t * _math.pi / 20),
             0.5 + (0.2 if t % 2 else 0.08) * _math.sin(t * _math.pi / 20)] for t in range(40)]
    features = [
        {"type": "Feature", "properties": {"zone_id": 5, "neighborhood": "Ring", "borough": "R"},
         "geometry": {"type": "Polygon", "coordinates": [ring + [ring[0]], hole + [hole[0]]]}},
        {"type": "Feature", "properties": {"zone_id": 7, "neighborhood": "Star", "borough": "S"},
         "geometry": {"type": "Polygon", "coordinates": [star + [star[0]]]}},
    ]
    path = os.path.join(scratch, "detailed.geojson")
    with open(path, "w") as f:
        json.dump({"type": "FeatureCollection", "features": features}, f)
    zt = read_zone_geojson(spark, path)
    polys = _polygons(zt.collect())
    rnd = random.Random(11)
    points = [(rnd.uniform(-0.1, 1.1), rnd.uniform(-0.1, 1.1)) for _ in range(3000)]
    trips = spark.createDataFrame(
        [(x, y, x, y) for x, y in points], POINT_SCHEMA
    )
    for cell in (None, 0.05):
        grid = zones.zone_grid(zone_polygons(zt), cell_deg=cell)
        located = zones.assign_trip_zones(trips, grid, ("pickup",)).collect()
        got = {(r.pickup_lon, r.pickup_lat): r.pickup_zone_id for r in located}
        for x, y in points:
            assert got[(x, y)] == python_zone(polys, x, y)[0], (cell, x, y)


def test_polygons_and_assignment_match_sql(spark, medium_dir):
    assert_same_rows(zone_jobs.read_zone_polygons(spark, medium_dir), medium_dir, READ_ZONE_POLYGONS_SQL)
    assert_same_rows(zone_jobs.assign_trip_zones(spark, medium_dir), medium_dir, zones.ASSIGN_TRIP_ZONES_SQL)
