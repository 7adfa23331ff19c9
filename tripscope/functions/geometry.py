"""Point-in-polygon as a native Spark expression.

A point (lon, lat) lies in a polygon when a ray running east from it crosses
the polygon's rings (holes included) an odd number of times. An edge counts
when exactly one of its endpoints has latitude above the point's and the
edge crosses the point's latitude east of the point. Points on a west or
south edge are therefore inside and points on an east or north edge outside,
so a point on an edge shared by two zones belongs to exactly one of them.

Polygons are handled as flat lists of edges ``struct<ax, ay, bx, by>``.
Crossings add up over rings, so the ring structure is not needed for the
test, and a list can be cut to the edges near a latitude band: only edges
that straddle the point's latitude can be crossed. The test uses Spark's
higher-order array functions, so it runs in the JVM with no Python round
trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def polygon_edges(rings: Column) -> Column:
    """Every edge of every ring (rings are closed lists of ``[lon, lat]``)."""

    def ring_edges(ring: Column) -> Column:
        steps = F.when(F.size(ring) > 1, F.sequence(F.lit(1), F.size(ring) - 1)).otherwise(
            F.array().cast("array<int>")
        )
        return F.transform(
            steps,
            lambda i: F.struct(
                ring[i - 1][0].alias("ax"), ring[i - 1][1].alias("ay"), ring[i][0].alias("bx"), ring[i][1].alias("by")
            ),
        )

    return F.flatten(F.transform(rings, ring_edges))


def edges_in_band(edges: Column, low: Column, high: Column) -> Column:
    """The edges whose latitude range meets ``[low, high]``."""
    return F.filter(edges, lambda e: (F.greatest(e["ay"], e["by"]) >= low) & (F.least(e["ay"], e["by"]) <= high))


def edges_contain(edges: Column, lon: Column, lat: Column) -> Column:
    """True when the ray east of the point crosses ``edges`` an odd number of times."""

    def crossed(e: Column) -> Column:
        straddles = (e["ay"] > lat) != (e["by"] > lat)
        crossing_lon = e["ax"] + (lat - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"])
        return straddles & (crossing_lon > lon)

    return (F.size(F.filter(edges, crossed)) % 2) == 1


def polygon_contains(rings: Column, lon: Column, lat: Column) -> Column:
    """True when the polygon with ``rings`` (outer ring and holes) holds the point."""
    return edges_contain(polygon_edges(rings), lon, lat)
