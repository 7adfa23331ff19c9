"""Dashboards that combine several report families in one scan.

Each figure is a conditional aggregate inside a single ``groupBy``, so the
trip table is read once and every figure equals the matching single report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import calendar_columns
from tripscope.functions.measures import plausible_speed, speed_mph
from tripscope.functions.payment import CARD, CASH, DISPUTED, normalized_payment
from tripscope.schema import TRIP_COLUMNS


def _charged_with_code(code: str) -> Column:
    return (F.col("total") > 0) & (normalized_payment("payment_type") == code)


def _sum_if(condition: Column, measure: str) -> Column:
    return F.sum(F.when(condition, F.col(measure)))


def _mean_plausible_mph() -> Column:
    return F.avg(F.when(plausible_speed(), speed_mph()))


def _mean_positive_tip() -> Column:
    positive = F.col("tip") > 0
    return F.try_divide(_sum_if(positive, "tip").cast("double"), F.count_if(positive).cast("double"))


def monthly_kpi_summary(trips: DataFrame) -> DataFrame:
    """Per (year, month) of pickup: trips, cash and card takings, disputes,
    surcharge, passengers and mean plausible speed."""
    return trips.groupBy(*calendar_columns(["year", "month"])).agg(
        F.count(F.lit(1)).alias("trips"),
        _sum_if(_charged_with_code(CASH), "total").alias("cash_amount"),
        _sum_if(_charged_with_code(CARD), "total").alias("card_amount"),
        F.count_if(_charged_with_code(DISPUTED)).alias("disputes"),
        F.sum("surcharge").alias("surcharge"),
        F.sum("passengers").cast("bigint").alias("passengers"),
        _mean_plausible_mph().alias("mean_mph"),
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Per pickup hour: trips, passengers, surcharge, disputes, mean plausible
    speed and mean positive tip."""
    return trips.groupBy(*calendar_columns(["hour"])).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passengers").cast("bigint").alias("passengers"),
        F.sum("surcharge").alias("surcharge"),
        F.count_if(_charged_with_code(DISPUTED)).alias("disputes"),
        _mean_plausible_mph().alias("mean_mph"),
        _mean_positive_tip().alias("mean_tip"),
    )


def driver_month_profile(trips: DataFrame) -> DataFrame:
    """Per driver and pickup month: trips, gross takings, tipped trips, mean
    positive tip and mean plausible speed."""
    return trips.groupBy("driver_id", *calendar_columns(["year", "month"])).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total").alias("earnings"),
        F.count_if(F.col("tip") > 0).alias("tipped_trips"),
        _mean_positive_tip().alias("mean_tip"),
        _mean_plausible_mph().alias("mean_mph"),
    )


TIME_GRAINS = ("year", "month", "day", "hour")
DEFAULT_MEASURES = ("trips", "surcharge", "passengers")

# Measures of the time-grain summary: how a date-hour value is computed from
# trips, how date-hour values roll up, and the output type.
_GRAIN_MEASURES = {
    "trips": (lambda: F.count(F.lit(1)), "bigint"),
    "surcharge": (lambda: F.sum("surcharge"), "decimal(22,2)"),
    "passengers": (lambda: F.sum("passengers").cast("bigint"), "bigint"),
    "amount": (lambda: F.sum("total"), "decimal(22,2)"),
    "tips": (lambda: F.sum("tip"), "decimal(22,2)"),
}


def time_grain_summary(
    trips: DataFrame, grains: Sequence[str] = TIME_GRAINS, measures: Sequence[str] = DEFAULT_MEASURES
) -> DataFrame:
    """``(grain, period, *measures)`` for single-part grains.

    The trips are aggregated once at date-hour grain (a few thousand rows per
    year after the map-side combine); every single-part grain is a function of
    the date-hour key, so the grains are rolled up from that small result
    instead of expanding the scan once per grain. Measures are sums and
    counts, so they roll up exactly.
    """
    grains, measures = list(grains), list(measures)
    for g in grains:
        if g not in TIME_GRAINS:
            raise ValueError(f"unknown time grain {g!r}; expected one of {TIME_GRAINS}")
    for m in measures:
        if m not in _GRAIN_MEASURES:
            raise ValueError(f"unknown measure {m!r}; expected one of {tuple(_GRAIN_MEASURES)}")
    if not grains:
        raise ValueError("no time grain given")
    fine = trips.groupBy(*calendar_columns(["year", "month", "day", "hour"])).agg(
        *[_GRAIN_MEASURES[m][0]().alias(m) for m in measures]
    )
    unpivot = F.explode(
        F.array(*[F.struct(F.lit(g).alias("grain"), F.col(g).alias("period")) for g in grains])
    ).alias("axis")
    return (
        fine.select(unpivot, *measures)
        .groupBy(F.col("axis.grain").alias("grain"), F.col("axis.period").alias("period"))
        .agg(*[F.sum(m).cast(_GRAIN_MEASURES[m][1]).alias(m) for m in measures])
    )


def trip_time_audit(trips: DataFrame) -> DataFrame:
    """Per source month, recorded trip time against the time between pickup and dropoff.

    ``(source_year, source_month, trips, timed_trips, differing,
    time_ratio)``. A month recorded in seconds has a ratio near 1. Only trips
    with a positive duration and a dropoff after the pickup are timed.
    """
    timed = (F.col("duration_s") > 0) & (F.col("dropoff_ts") > F.col("pickup_ts"))
    elapsed = F.when(timed, F.timestamp_diff("MICROSECOND", F.col("pickup_ts"), F.col("dropoff_ts")))
    recorded = F.when(timed, F.col("duration_s").cast("bigint") * 1_000_000)
    total = [F.sum(c.cast("decimal(20,0)")).cast("double") for c in (elapsed, recorded)]
    return trips.groupBy("source_year", "source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(timed).alias("timed_trips"),
        F.count_if(elapsed != recorded).alias("differing"),
        F.try_divide(*total).alias("time_ratio"),
    )


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Two 64-bit hashes of the row. Equal rows (NULL equal to NULL) give equal
    hashes; distinct rows differ except with negligible probability. The hashes
    pass over NULLs, so where these stand is hashed too."""
    values = [F.array(*[F.isnull(c) for c in columns]), *columns]
    return F.struct(F.xxhash64(*values).alias("first"), F.xxhash64(F.lit(1), *values).alias("second"))


def quality_profile(trips: DataFrame) -> DataFrame:
    """Per source month: trips and counts of the defects the analyses trip over.

    Two aggregations. The first groups equal rows by their fingerprint: equal
    rows share every defect flag, so each group carries only its copy count
    and one bitmask of flags (about 40 bytes per distinct row cross the
    shuffle, not the row). The second sums copies per month, counts the
    groups (distinct rows) and weighs each flag by its group's copies.
    """
    usable = (F.col("duration_s") > 0) & (F.col("distance_mi") > 0)
    flags = {
        "negative_fares": F.col("fare") < 0,
        "negative_tips": F.col("tip") < 0,
        "unusable_for_speed": ~F.coalesce(usable, F.lit(False)),
        "implausible_speeds": usable & (F.col("distance_mi") * 3600 >= F.col("duration_s").cast("bigint") * 100),
        "off_month": (F.year("pickup_ts") != F.col("source_year")) | (F.month("pickup_ts") != F.col("source_month")),
        "zero_points": (F.col("pickup_lon") == 0) & (F.col("pickup_lat") == 0),
    }
    bits = {name: 1 << i for i, name in enumerate(flags)}
    mask = sum((F.when(cond, F.lit(bits[name])).otherwise(F.lit(0)) for name, cond in flags.items()), F.lit(0))
    per_row = trips.groupBy("source_year", "source_month", row_fingerprint(TRIP_COLUMNS).alias("fingerprint")).agg(
        F.count(F.lit(1)).alias("copies"), F.max(mask).alias("flags")
    )
    flagged = {
        name: F.sum(F.when((F.col("flags").bitwiseAND(F.lit(bit))) != 0, F.col("copies")).otherwise(F.lit(0)))
        for name, bit in bits.items()
    }
    per_month = per_row.groupBy("source_year", "source_month").agg(
        F.sum("copies").alias("trips"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[c.alias(name) for name, c in flagged.items()],
    )
    return per_month.select(
        "source_year",
        "source_month",
        "trips",
        "negative_fares",
        "negative_tips",
        "unusable_for_speed",
        "implausible_speeds",
        (F.col("trips") - F.col("distinct_rows")).alias("duplicate_rows"),
        "off_month",
        "zero_points",
    )


TRIP_TIME_AUDIT_SQL = """
SELECT source_year, source_month, count(*) AS trips, count(elapsed) AS timed_trips,
       count(*) FILTER (WHERE elapsed <> duration_s::BIGINT * 1000000) AS differing,
       sum(elapsed)::DOUBLE / 1e6 / nullif(sum(duration_s) FILTER (WHERE elapsed IS NOT NULL), 0) AS time_ratio
FROM (SELECT *, CASE WHEN duration_s > 0 AND dropoff_ts > pickup_ts THEN epoch_us(dropoff_ts) - epoch_us(pickup_ts) END
             AS elapsed FROM trips)
GROUP BY ALL
"""

_CODE_SQL = "replace(replace(upper(trim(payment_type, ' ')), 'CAS', 'CSH'), 'CRD', 'CRE')"
_PLAUSIBLE_SQL = "duration_s > 0 AND distance_mi > 0 AND distance_mi * 3600 < 100 * duration_s::BIGINT"
_SPEED_SQL = "distance_mi::DOUBLE * 3600.0 / duration_s::DOUBLE"

MONTHLY_KPI_SUMMARY_SQL = f"""
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month, count(*) AS trips,
       sum(total) FILTER (WHERE total > 0 AND {_CODE_SQL} = 'CSH')::DECIMAL(22,2) AS cash_amount,
       sum(total) FILTER (WHERE total > 0 AND {_CODE_SQL} = 'CRE')::DECIMAL(22,2) AS card_amount,
       count(*) FILTER (WHERE total > 0 AND {_CODE_SQL} = 'DIS') AS disputes,
       sum(surcharge)::DECIMAL(22,2) AS surcharge,
       sum(passengers)::BIGINT AS passengers,
       avg({_SPEED_SQL}) FILTER (WHERE {_PLAUSIBLE_SQL}) AS mean_mph
FROM trips GROUP BY ALL
"""

HOURLY_PROFILE_SQL = f"""
SELECT hour(pickup_ts)::INT AS hour, count(*) AS trips,
       sum(passengers)::BIGINT AS passengers,
       sum(surcharge)::DECIMAL(22,2) AS surcharge,
       count(*) FILTER (WHERE total > 0 AND {_CODE_SQL} = 'DIS') AS disputes,
       avg({_SPEED_SQL}) FILTER (WHERE {_PLAUSIBLE_SQL}) AS mean_mph,
       (sum(tip) FILTER (WHERE tip > 0))::DOUBLE / nullif(count(*) FILTER (WHERE tip > 0), 0) AS mean_tip
FROM trips GROUP BY ALL
"""

DRIVER_MONTH_PROFILE_SQL = f"""
SELECT driver_id, year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month, count(*) AS trips,
       sum(total)::DECIMAL(22,2) AS earnings,
       count(*) FILTER (WHERE tip > 0) AS tipped_trips,
       (sum(tip) FILTER (WHERE tip > 0))::DOUBLE / nullif(count(*) FILTER (WHERE tip > 0), 0) AS mean_tip,
       avg({_SPEED_SQL}) FILTER (WHERE {_PLAUSIBLE_SQL}) AS mean_mph
FROM trips GROUP BY ALL
"""

TIME_GRAIN_SUMMARY_SQL = """
SELECT 'year' AS grain, year(pickup_ts)::INT AS period, count(*) AS trips,
       sum(surcharge)::DECIMAL(22,2) AS surcharge, sum(passengers)::BIGINT AS passengers
FROM trips GROUP BY ALL
UNION ALL
SELECT 'month', month(pickup_ts)::INT, count(*), sum(surcharge)::DECIMAL(22,2), sum(passengers)::BIGINT
FROM trips GROUP BY ALL
UNION ALL
SELECT 'day', day(pickup_ts)::INT, count(*), sum(surcharge)::DECIMAL(22,2), sum(passengers)::BIGINT
FROM trips GROUP BY ALL
UNION ALL
SELECT 'hour', hour(pickup_ts)::INT, count(*), sum(surcharge)::DECIMAL(22,2), sum(passengers)::BIGINT
FROM trips GROUP BY ALL
"""

QUALITY_PROFILE_SQL = """
WITH per_row AS (
  SELECT source_year, source_month, count(*) AS copies,
         count(*) FILTER (WHERE fare < 0) AS negative_fares,
         count(*) FILTER (WHERE tip < 0) AS negative_tips,
         count(*) FILTER (WHERE NOT coalesce(duration_s > 0 AND distance_mi > 0, false)) AS unusable_for_speed,
         count(*) FILTER (WHERE duration_s > 0 AND distance_mi > 0
                            AND distance_mi * 3600 >= 100 * duration_s::BIGINT) AS implausible_speeds,
         count(*) FILTER (WHERE year(pickup_ts) <> source_year OR month(pickup_ts) <> source_month) AS off_month,
         count(*) FILTER (WHERE pickup_lon = 0 AND pickup_lat = 0) AS zero_points
  FROM trips
  GROUP BY car_id, driver_id, vendor, rate_code, pickup_ts, dropoff_ts, passengers, duration_s,
           distance_mi, pickup_lon, pickup_lat, dropoff_lon, dropoff_lat, payment_type, fare,
           surcharge, mta_tax, tip, tolls, total, source_year, source_month
)
SELECT source_year, source_month, sum(copies)::BIGINT AS trips,
       sum(negative_fares)::BIGINT AS negative_fares, sum(negative_tips)::BIGINT AS negative_tips,
       sum(unusable_for_speed)::BIGINT AS unusable_for_speed,
       sum(implausible_speeds)::BIGINT AS implausible_speeds,
       (sum(copies) - count(*))::BIGINT AS duplicate_rows,
       sum(off_month)::BIGINT AS off_month, sum(zero_points)::BIGINT AS zero_points
FROM per_row GROUP BY ALL
"""

