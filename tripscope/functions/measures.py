"""Trip measures shared by several report families.

Money and distance are exact decimals. Speeds are computed from them without
rounding: a trip is *usable* for speed when ``duration_s > 0`` and
``distance_mi > 0``; it is *plausible* when, in addition, it is strictly
slower than a cap (``distance_mi * 3600 < cap * duration_s``), which is an
exact decimal comparison. Money means are the exact decimal sum over the
count, so they do not depend on the order rows are added in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MAX_MPH = 100

# Upper bounds of the distance bands in miles; a band is named by its bound.
DISTANCE_BAND_BOUNDS = (10, 20, 30, 50, 70, 100)
# Band of distances above the last bound; zero, negative or NULL is band 0.
DISTANCE_BAND_ABOVE = 200


def usable_for_speed() -> Column:
    return (F.col("duration_s") > 0) & (F.col("distance_mi") > 0)


def below_speed(max_mph: float | int = DEFAULT_MAX_MPH) -> Column:
    """Strictly slower than ``max_mph``, compared exactly."""
    return F.col("distance_mi") * 3600 < F.col("duration_s").cast("bigint") * F.lit(max_mph)


def above_speed(limit_mph: float | int) -> Column:
    """Strictly faster than ``limit_mph``, compared exactly."""
    return F.col("distance_mi") * 3600 > F.col("duration_s").cast("bigint") * F.lit(limit_mph)


def plausible_speed(max_mph: float | int = DEFAULT_MAX_MPH) -> Column:
    return usable_for_speed() & below_speed(max_mph)


def speed_mph() -> Column:
    """Per-trip speed in miles per hour (NULL when the duration is zero)."""
    return F.try_divide(F.col("distance_mi").cast("double") * 3600.0, F.col("duration_s").cast("double"))


def speed_bin() -> Column:
    """Speed truncated (not rounded) to 0.1 mph, in exact arithmetic.

    Meaningful for usable trips only: tenths = floor(cents * 360 / seconds).
    The decimal quotient keeps 14 places, far finer than the smallest gap
    (1 / seconds, at least 1 / 2**31) between a quotient below a whole number
    and that number, so the floor is exact.
    """
    cents = (F.col("distance_mi") * 100).cast("decimal(20,0)")
    seconds = F.col("duration_s").cast("decimal(20,0)")
    tenths = F.floor(cents * 360 / seconds)
    return (tenths.cast("decimal(20,0)") / 10).cast("decimal(20,1)")


def distance_band(col: str = "distance_mi") -> Column:
    """Label by upper bound: (0,10] is 10, ..., (70,100] is 100, above is 200;
    zero, negative or NULL is 0."""
    d = F.col(col)
    band = F.when(d.isNull() | (d <= 0), F.lit(0))
    for bound in DISTANCE_BAND_BOUNDS:
        band = band.when(d <= bound, F.lit(bound))
    return band.otherwise(F.lit(DISTANCE_BAND_ABOVE))


def decimal_mean(col: str | Column) -> Column:
    """Mean of a decimal column as a double: exact sum over count, NULLs skipped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
