"""Assign trips to neighborhood zones and report by neighborhood and borough.

Point-in-polygon over every trip is the expensive step, so it is planned as
a grid lookup:

1. Each polygon's extent is cut into square grid cells; every cell gets the
   sorted list of polygons whose extent touches it. The list is built from
   the zone table alone, so its size is bounded by the zones, not the trips.
2. Each trip point computes its cell (only when it lies inside the overall
   extent of the zones, so absurd coordinates never overflow) and joins the
   cell table on that key. The cell table is broadcast when its measured
   size is under a limit, so the trips are never shuffled; above the limit
   the same left join runs as a shuffle join. Cell keys are unique, so the
   left join keeps exactly one row per trip.
3. The point is tested against each candidate with the ray-crossing
   expression; the first match in ``zone_id`` order wins, so overlapping
   zones resolve to the lowest id. No match or a NULL point gives NULL.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import calendar_columns
from tripscope.functions.geometry import edges_contain, edges_in_band, polygon_edges
from tripscope.functions.measures import decimal_mean
from tripscope.operators.filters import plausible_speed_trips

# Finest grid cell tried (degrees); coarser cells are used when the cell
# table would exceed the broadcast budget.
FINEST_CELL_DEG = 0.0025
COARSEST_CELL_DEG = 1.0
# Largest cell table, in polygon points summed over cells, that is broadcast.
MAX_BROADCAST_POINTS = 5_000_000

ZONE_FIELDS = ("zone_id", "neighborhood", "borough")
# Columns of the cell table.
CELL_X, CELL_Y, CANDIDATES = "_zone_cell_x", "_zone_cell_y", "_zone_candidates"


@dataclass(frozen=True)
class ZoneGrid:
    """The cell table and the facts about it the trip side needs."""

    cells: DataFrame
    cell_deg: float
    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float
    broadcast: bool


def _cell(value: Column, cell_deg: float) -> Column:
    return F.floor(value / F.lit(cell_deg))


def _cells_spanned(lo: float, hi: float, cell_deg: float) -> int:
    return math.floor(hi / cell_deg) - math.floor(lo / cell_deg) + 1


def choose_cell_deg(extents: list[tuple[float, float, float, float, int]], max_points: int) -> float:
    """The finest cell size (from FINEST_CELL_DEG, doubling) whose cell table
    holds at most ``max_points`` polygon points; ``extents`` are
    ``(min_lon, min_lat, max_lon, max_lat, points)`` per polygon."""
    cell = FINEST_CELL_DEG
    while cell < COARSEST_CELL_DEG:
        size = sum(
            _cells_spanned(x0, x1, cell) * _cells_spanned(y0, y1, cell) * n for x0, y0, x1, y1, n in extents
        )
        if size <= max_points:
            break
        cell *= 2
    return cell


def zone_grid(
    polygons: DataFrame, cell_deg: float | None = None, max_points: int = MAX_BROADCAST_POINTS
) -> ZoneGrid:
    """Build the cell table (cell x, cell y, sorted candidates) from polygons
    (as given by :func:`tripscope.sources.zones.zone_polygons`).

    The extent and point count of every polygon (one small row each; the
    zones, not the trips) decide the cell size when none is given and whether
    the table is broadcast.
    """
    if cell_deg is not None and cell_deg <= 0:
        raise ValueError("cell_deg must be positive")
    points = F.aggregate(F.col("rings"), F.lit(0), lambda acc, ring: acc + F.size(ring))
    extents = [
        (r[0], r[1], r[2], r[3], r[4])
        for r in polygons.select("min_lon", "min_lat", "max_lon", "max_lat", points.alias("points")).collect()
        if r[0] is not None
    ]
    if not extents:
        raise ValueError("no zone polygons")
    if cell_deg is None:
        cell_deg = choose_cell_deg(extents, max_points)
    cell_points = sum(
        _cells_spanned(x0, x1, cell_deg) * _cells_spanned(y0, y1, cell_deg) * n for x0, y0, x1, y1, n in extents
    )
    facts = {
        "min_lon": min(e[0] for e in extents),
        "min_lat": min(e[1] for e in extents),
        "max_lon": max(e[2] for e in extents),
        "max_lat": max(e[3] for e in extents),
    }

    # A point of cell row y has latitude in [y, y + 1) cells (up to rounding),
    # so only edges meeting rows y - 1 .. y + 2 can straddle it.
    band_edges = edges_in_band(
        F.col("edges"), (F.col("cell_y") - 1) * F.lit(cell_deg), (F.col("cell_y") + 2) * F.lit(cell_deg)
    )
    candidate = F.struct("zone_id", "polygon_index", "neighborhood", "borough", band_edges.alias("edges"))
    # One generator per projection: expand columns of cells, then rows.
    expanded = (
        polygons.withColumn("edges", polygon_edges(F.col("rings")))
        .withColumn(
            "cell_x", F.explode(F.sequence(_cell(F.col("min_lon"), cell_deg), _cell(F.col("max_lon"), cell_deg)))
        )
        .withColumn(
            "cell_y", F.explode(F.sequence(_cell(F.col("min_lat"), cell_deg), _cell(F.col("max_lat"), cell_deg)))
        )
        .select("cell_x", "cell_y", candidate.alias("candidate"))
        # A polygon with no edge near a cell's rows cannot hold its points.
        .filter(F.size("candidate.edges") > 0)
    )
    cells = expanded.groupBy(F.col("cell_x").alias(CELL_X), F.col("cell_y").alias(CELL_Y)).agg(
        F.sort_array(F.collect_list("candidate")).alias(CANDIDATES)
    )
    return ZoneGrid(
        cells=cells,
        cell_deg=cell_deg,
        min_lon=facts["min_lon"],
        min_lat=facts["min_lat"],
        max_lon=facts["max_lon"],
        max_lat=facts["max_lat"],
        broadcast=cell_points <= max_points,
    )


def locate(trips: DataFrame, grid: ZoneGrid, end: str) -> DataFrame:
    """Add ``<end>_zone_id``, ``<end>_neighborhood`` and ``<end>_borough`` for
    the point ``(<end>_lon, <end>_lat)``; ``end`` is ``pickup`` or ``dropoff``.

    Each end joins the cell table on its own; the table is built from the
    zones alone, so a second copy costs no work on the trips.
    """
    lon, lat = F.col(f"{end}_lon"), F.col(f"{end}_lat")
    inside_extent = lon.between(grid.min_lon, grid.max_lon) & lat.between(grid.min_lat, grid.max_lat)
    cx, cy = f"_{end}_cell_x", f"_{end}_cell_y"
    located = trips.withColumns(
        {
            cx: F.when(inside_extent, _cell(lon, grid.cell_deg)),
            cy: F.when(inside_extent, _cell(lat, grid.cell_deg)),
        }
    )
    cells = F.broadcast(grid.cells) if grid.broadcast else grid.cells
    joined = located.join(cells, (F.col(cx) == F.col(CELL_X)) & (F.col(cy) == F.col(CELL_Y)), "left")
    match = F.try_element_at(F.filter(F.col(CANDIDATES), lambda z: edges_contain(z["edges"], lon, lat)), F.lit(1))
    # The test runs once per point; its fields are read from the one result.
    found = f"_{end}_zone"
    return (
        joined.withColumn(found, match)
        .withColumns({f"{end}_{field}": F.col(found).getField(field) for field in ZONE_FIELDS})
        .drop(cx, cy, CELL_X, CELL_Y, CANDIDATES, found)
    )


def assign_trip_zones(trips: DataFrame, grid: ZoneGrid, ends: tuple[str, ...] = ("pickup", "dropoff")) -> DataFrame:
    """Every trip, duplicates kept, with zone id, neighborhood and borough of
    each requested end."""
    for end in ends:
        if end not in ("pickup", "dropoff"):
            raise ValueError(f"unknown trip end {end!r}")
        trips = locate(trips, grid, end)
    return trips


def _area_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trips"),
        F.sum("total").alias("amount"),
        decimal_mean("tip").alias("mean_tip"),
        decimal_mean("distance_mi").alias("mean_distance"),
    ]


ZONE_LEVELS = ("neighborhood", "borough")


def zone_summary(enriched: DataFrame, end: str, level: str) -> DataFrame:
    """``(<end>_<level>, trips, amount, mean_tip, mean_distance)`` per pickup or
    dropoff neighborhood or borough. One NULL row gathers trips in no zone
    (and, for boroughs, in a zone without one)."""
    if end not in ("pickup", "dropoff"):
        raise ValueError(f"unknown trip end {end!r}")
    if level not in ZONE_LEVELS:
        raise ValueError(f"unknown zone level {level!r}; expected one of {ZONE_LEVELS}")
    return enriched.groupBy(f"{end}_{level}").agg(*_area_measures())


def pickup_neighborhood_summary(enriched: DataFrame) -> DataFrame:
    return zone_summary(enriched, "pickup", "neighborhood")


def dropoff_borough_summary(enriched: DataFrame) -> DataFrame:
    return zone_summary(enriched, "dropoff", "borough")


def pickup_borough_summary(enriched: DataFrame) -> DataFrame:
    return zone_summary(enriched, "pickup", "borough")


def dropoff_neighborhood_summary(enriched: DataFrame) -> DataFrame:
    return zone_summary(enriched, "dropoff", "neighborhood")


def borough_flows(enriched: DataFrame) -> DataFrame:
    """``(pickup_borough, dropoff_borough, trips, amount)``, NULL a value of its own."""
    return enriched.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total").alias("amount")
    )


def borough_hourly_flows(enriched: DataFrame) -> DataFrame:
    """``(pickup_borough, dropoff_borough, hour, trips)``, NULL a value of its own."""
    keys = ["pickup_borough", "dropoff_borough", *calendar_columns(["hour"])]
    return enriched.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))


def zone_hourly_pickups(enriched: DataFrame) -> DataFrame:
    """``(pickup_neighborhood, hour, trips, mean_distance)``."""
    return enriched.groupBy("pickup_neighborhood", *calendar_columns(["hour"])).agg(
        F.count(F.lit(1)).alias("trips"), decimal_mean("distance_mi").alias("mean_distance")
    )


def zone_speed_summary(enriched: DataFrame) -> DataFrame:
    """``(pickup_neighborhood, hour, trips, mean_mph)``: plausible trips
    (strictly below 100 mph) and their unweighted mean speed per pickup
    neighborhood and hour, to show where traffic is slow."""
    return (
        plausible_speed_trips(enriched)
        .groupBy("pickup_neighborhood", *calendar_columns(["hour"]))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("speed_mph").alias("mean_mph"))
    )


def _assigned_sql(end: str, source: str) -> str:
    """Reference SQL: ``source`` with the zone of one end, by counting edge
    crossings of every point against every polygon edge."""
    return f"""
WITH polys AS (
  SELECT zone_id, unnest(CASE WHEN geom_type = 'Polygon'
                              THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
                              ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END) AS rings
  FROM zones
), numbered AS (
  SELECT row_number() OVER () AS poly_id, zone_id, rings FROM polys
), ring_rows AS (
  SELECT poly_id, zone_id, unnest(rings) AS ring FROM numbered
), edges AS (
  SELECT poly_id, zone_id, ring[i][1] AS ax, ring[i][2] AS ay, ring[i + 1][1] AS bx, ring[i + 1][2] AS by
  FROM (SELECT poly_id, zone_id, ring, unnest(range(1, len(ring))) AS i FROM ring_rows)
), points AS (
  SELECT row_number() OVER () AS rid, * FROM {source}
), hits AS (
  SELECT p.rid, e.poly_id, e.zone_id
  FROM points p JOIN edges e
    ON (e.ay > p.{end}_lat) <> (e.by > p.{end}_lat)
   AND e.ax + (p.{end}_lat - e.ay) * (e.bx - e.ax) / (e.by - e.ay) > p.{end}_lon
  GROUP BY ALL HAVING count(*) % 2 = 1
), best AS (
  SELECT rid, min(zone_id) AS zone_id FROM hits GROUP BY rid
)
SELECT p.* EXCLUDE (rid), z.zone_id AS {end}_zone_id, z.neighborhood AS {end}_neighborhood,
       z.borough AS {end}_borough
FROM points p LEFT JOIN best b ON p.rid = b.rid LEFT JOIN zones z ON z.zone_id = b.zone_id
"""


_AREA_MEASURES_SQL = """count(*) AS trips, sum(total)::DECIMAL(22,2) AS amount,
       sum(tip)::DOUBLE / count(tip) AS mean_tip,
       sum(distance_mi)::DOUBLE / count(distance_mi) AS mean_distance"""

PICKUP_NEIGHBORHOOD_SUMMARY_SQL = f"""
SELECT pickup_neighborhood, {_AREA_MEASURES_SQL}
FROM ({_assigned_sql("pickup", "trips")}) GROUP BY ALL
"""

PICKUP_BOROUGH_SUMMARY_SQL = f"""
SELECT pickup_borough, {_AREA_MEASURES_SQL}
FROM ({_assigned_sql("pickup", "trips")}) GROUP BY ALL
"""

DROPOFF_NEIGHBORHOOD_SUMMARY_SQL = f"""
SELECT dropoff_neighborhood, {_AREA_MEASURES_SQL}
FROM ({_assigned_sql("dropoff", "trips")}) GROUP BY ALL
"""

DROPOFF_BOROUGH_SUMMARY_SQL = f"""
SELECT dropoff_borough, {_AREA_MEASURES_SQL}
FROM ({_assigned_sql("dropoff", "trips")}) GROUP BY ALL
"""

BOROUGH_FLOWS_SQL = f"""
SELECT pickup_borough, dropoff_borough, count(*) AS trips, sum(total)::DECIMAL(22,2) AS amount
FROM ({_assigned_sql("dropoff", "(" + _assigned_sql("pickup", "trips") + ")")}) GROUP BY ALL
"""

BOROUGH_HOURLY_FLOWS_SQL = f"""
SELECT pickup_borough, dropoff_borough, hour(pickup_ts)::INT AS hour, count(*) AS trips
FROM ({_assigned_sql("dropoff", "(" + _assigned_sql("pickup", "trips") + ")")}) GROUP BY ALL
"""

ZONE_HOURLY_PICKUPS_SQL = f"""
SELECT pickup_neighborhood, hour(pickup_ts)::INT AS hour, count(*) AS trips,
       sum(distance_mi)::DOUBLE / count(distance_mi) AS mean_distance
FROM ({_assigned_sql("pickup", "trips")}) GROUP BY ALL
"""

ASSIGN_TRIP_ZONES_SQL = f"""
SELECT * FROM ({_assigned_sql("dropoff", "(" + _assigned_sql("pickup", "trips") + ")")})
"""

ZONE_SPEED_SUMMARY_SQL = f"""
SELECT pickup_neighborhood, hour(pickup_ts)::INT AS hour, count(*) AS trips,
       avg(distance_mi::DOUBLE * 3600.0 / duration_s::DOUBLE) AS mean_mph
FROM ({_assigned_sql("pickup", "trips")})
WHERE duration_s > 0 AND distance_mi > 0 AND distance_mi * 3600 < 100 * duration_s::BIGINT
GROUP BY ALL
"""
