"""Pickup hotspots: k-means cluster centers of pickup points.

The points are summed up per cell of a grid over the city, and cells on a border
between clusters once more in finer cells. Only a strip along the borders is split,
and the finer its cells, the narrower it is. So the size of this table depends on the
grid, not on the number of points. It is enough to find centers that about equal
their clusters' means, without reading a point. Each such solution is then
measured: a cell that lies inside one cluster adds its sums, since the area nearest to
a center is convex, and only the points of cells on a border are read again. What is
found to be off corrects the next solution, or asks for finer cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The city box that pickup points must fall in (degrees).
CITY_BOX = {"min_lon": -74.3, "max_lon": -73.6, "min_lat": 40.4, "max_lat": 41.0}
CENTER = np.array([-73.95, 40.7])
DEFAULT_K = 8
# Steps a side of the finest grid over the box, and the powers of two of them that a cell is wide, coarse to fine.
STEPS = 1 << 14
WIDTHS = (6, 4, 2, 0)
# Farthest that a cluster's mean may lie from its center at the end (degrees).
TOLERANCE = 1e-7
# How far from a border cells are split, in parts of their own width.
MARGIN = 0.5
MAX_PASSES = 2000


def pickup_points(trips: DataFrame, box: dict[str, float] = CITY_BOX) -> DataFrame:
    """``(lon, lat)`` of every pickup inside the box, duplicates kept."""
    lon, lat = F.col("pickup_lon"), F.col("pickup_lat")
    return trips.filter(
        lon.isNotNull() & lat.isNotNull()
        & lon.between(box["min_lon"], box["max_lon"])
        & lat.between(box["min_lat"], box["max_lat"])
    ).select(lon.alias("lon"), lat.alias("lat"))


def with_steps(points: DataFrame, box: dict[str, float] = CITY_BOX) -> DataFrame:
    """Add ``x`` and ``y``, the place of each point of the box on the finest grid."""

    def step(value: str, low: float, high: float) -> Column:
        return F.floor((F.col(value) - low) * (STEPS / (high - low))).cast("int")

    return points.withColumns({
        "x": step("lon", box["min_lon"], box["max_lon"]), "y": step("lat", box["min_lat"], box["max_lat"])
    })


def nearest_center(centers: np.ndarray) -> Column:
    """Index of the nearest center by Euclidean distance, ties to the lower index.

    The centers enter as one array constant, so the generated code is the same
    in every step and is compiled once.
    """
    lon, lat = F.col("lon"), F.col("lat")
    scored = F.transform(
        F.lit(centers.tolist()), lambda c, i: F.struct(((lon - c[0]) ** 2 + (lat - c[1]) ** 2).alias("d"), i.alias("i"))
    )
    return F.array_min(scored)["i"]


def _distances(places: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of each center (row) to each place, less the same amount for all centers of a place."""
    centers = centers - CENTER
    return (centers**2).sum(1)[:, None] - 2 * centers @ (places - CENTER).T


def _sum_cells(points: DataFrame, width: int) -> np.ndarray:
    """Rows of (width, x, y, count, sums of longitude and latitude, their minima, their maxima)."""
    cell = [F.shiftright(c, width).alias(c) for c in ("x", "y")]
    sums = [F.count(F.lit(1)), F.sum("lon"), F.sum("lat"), F.min("lon"), F.min("lat"), F.max("lon"), F.max("lat")]
    table = points.groupBy(*cell).agg(*[c.alias(f"c{i}") for i, c in enumerate(sums)]).toArrow()
    values = np.stack([c.to_numpy().astype(float) for c in table.columns], 1).reshape(-1, 9)
    values = values[np.lexsort((values[:, 1], values[:, 0]))]
    return np.column_stack([np.full(len(values), width), values])


class _Cells:
    """The points summed up by cells of several widths."""

    def __init__(self, points: DataFrame):
        self.points = points
        self._set(_sum_cells(points, WIDTHS[0]))

    def _set(self, rows: np.ndarray) -> None:
        self.rows, self.width, self.count = rows, rows[:, 0], rows[:, 3]
        self.sums, self.low, self.high = rows[:, 4:6], rows[:, 6:8], rows[:, 8:]
        self.means = self.sums / self.count[:, None]
        self.weights = np.ascontiguousarray(rows[:, 3:6].T)

    def points_of(self, cells: np.ndarray) -> DataFrame:
        """The points of some cells, by a broadcast of the cells."""
        found = None
        for width in WIDTHS:
            names = self.rows[cells & (self.width == width), 1:3].astype(np.int32)
            if len(names):
                table = pa.table({"cx": names[:, 0], "cy": names[:, 1]})
                wanted = F.broadcast(self.points.sparkSession.createDataFrame(table))
                at = [F.shiftright(c, width) for c in ("x", "y")]
                part = self.points.join(wanted, (at[0] == F.col("cx")) & (at[1] == F.col("cy")), "left_semi")
                found = part if found is None else found.unionAll(part)
        return self.points.limit(0) if found is None else found

    def refine(self, centers: np.ndarray, width: int) -> bool:
        """Split the widest cells on a border into the next finer ones; False if none is wider than ``width``.

        Cells close by are split with them, as the border will still move.
        """
        several = (self.low < self.high).any(1)
        wide = several & (self.width > width) & (self.inside(centers) < 0)
        if not wide.any():
            return False
        widest = self.width[wide].max()
        degrees = 2**widest * (CITY_BOX["max_lon"] - CITY_BOX["min_lon"]) / STEPS
        split = several & (self.width == widest) & (self.inside(centers, MARGIN * degrees) < 0)
        finer = max(w for w in WIDTHS if w < widest)
        self._set(np.concatenate([self.rows[~split], _sum_cells(self.points_of(split), finer)]))
        return True

    def total(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Rows of (count, sum of longitudes, sum of latitudes), one per cluster; cells of cluster -1 are left out."""
        return np.stack([np.bincount(cluster + 1, w, k + 1)[1:] for w in self.weights], 1)

    def inside(self, centers: np.ndarray, margin: float = 0.0) -> np.ndarray:
        """The cluster that each cell, widened by ``margin``, lies in as a whole, or -1."""
        low, high = self.low - margin, self.high + margin
        corners = [np.column_stack([lon, lat]) for lon in (low[:, 0], high[:, 0]) for lat in (low[:, 1], high[:, 1])]
        nearest = []
        for places in corners:
            distance = _distances(places, centers)
            first, second = np.partition(distance, 1, 0)[:2] if len(centers) > 1 else (0, 1)
            nearest.append(np.where(second - first > 1e-12, distance.argmin(0), -1))
        return np.where(np.ptp(nearest, 0) == 0, nearest[0], -1)

    def means_near(self, centers: np.ndarray) -> np.ndarray:
        """About the mean of every cluster: whole cells go to the center nearest to their mean."""
        total = self.total(_distances(self.means, centers).argmin(0), len(centers))
        filled = total[:, :1] > 0
        return np.where(filled, total[:, 1:] / np.maximum(total[:, :1], 1), centers)

    def settle(self, centers: np.ndarray, offset: np.ndarray | float = 0.0) -> np.ndarray:
        """Centers that about equal their clusters' means plus ``offset``."""
        for _ in range(1000):
            before, centers = centers, self.means_near(centers) + offset
            if np.abs(centers - before).max() < TOLERANCE / 10:
                break
        return centers

    def start(self, k: int, seed: int) -> np.ndarray:
        """Settled centers, begun from cells far from each other."""
        draw = np.random.default_rng(seed)
        chosen = self.means[draw.choice(len(self.means), 1, p=self.count / self.count.sum())]
        while len(chosen) < k:
            away = ((self.means[:, None] - chosen[None]) ** 2).sum(2).min(1) * self.count
            if away.any():
                chosen = np.vstack([chosen, self.means[draw.choice(len(self.means), p=away / away.sum())]])
            else:
                chosen = np.vstack([chosen, chosen[-1] + 1e-4])
        return self.settle(chosen)


def _exact_means(cells: _Cells, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and size of every cluster."""
    inside = cells.inside(centers)
    total = cells.total(inside, len(centers))
    border = cells.points_of(inside < 0).groupBy(nearest_center(centers).alias("i"))
    for i, *sums in border.agg(F.count(F.lit(1)), F.sum("lon"), F.sum("lat")).collect():
        total[i] += sums
    return total[:, 1:] / np.maximum(total[:, :1], 1), total[:, 0].astype(int)


def _settle(cells: _Cells, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centers that equal their clusters' means within ``TOLERANCE``, and the clusters' sizes.

    Raises an error if ``MAX_PASSES`` steps don't get there.
    """
    last, level = np.inf, 1
    for _ in range(MAX_PASSES):
        while cells.refine(centers, WIDTHS[level]):
            centers = cells.settle(centers)
        # In output order, as ties go to the lower number.
        centers = centers[np.lexsort((centers[:, 1], centers[:, 0]))]
        means, sizes = _exact_means(cells, centers)
        empty = np.flatnonzero(sizes == 0)
        if len(empty):
            # A cluster lost every point: restart it beside the largest one.
            means[empty] = means[sizes.argmax()] + 1e-4 * (empty[:, None] + 1)
            centers, last = means, np.inf
            continue
        moved = np.hypot(*(means - centers).T).max()
        if moved <= TOLERANCE:
            return centers, sizes
        if moved < last / 2:
            centers = cells.settle(means, means - cells.means_near(centers))
        else:
            centers, level = means, min(level + 1, len(WIDTHS) - 1)
        last = min(last, moved)
    raise RuntimeError(f"pickup hotspots did not settle within {MAX_PASSES} passes")


def pickup_hotspots(trips: DataFrame, k: int = DEFAULT_K, seed: int = 1) -> DataFrame:
    """``(cluster, center_lon, center_lat, trips)`` numbered 0..k-1 by
    center longitude, then latitude. Needs at least ``k`` different points."""
    points = with_steps(pickup_points(trips)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cells = _Cells(points)
        centers, sizes = _settle(cells, cells.start(k, seed))
    finally:
        points.unpersist()
    rows = [(i, float(c[0]), float(c[1]), int(n)) for i, (c, n) in enumerate(zip(centers, sizes))]
    return trips.sparkSession.createDataFrame(rows, "cluster int, center_lon double, center_lat double, trips bigint")
