"""Findings on disputes, payments, tips and holidays, tested against the whole trip table.

Each report aggregates the trips once, by date or by date and hour, and
compares periods on that small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import is_holiday
from tripscope.functions.measures import DISTANCE_BAND_ABOVE, DISTANCE_BAND_BOUNDS, distance_band, share
from tripscope.functions.payment import CARD, CASH, DISPUTED, normalized_payment

DISTANCE_BANDS = (*DISTANCE_BAND_BOUNDS, DISTANCE_BAND_ABOVE)
LONG_TRIP_BANDS = (70, 100, 200)
_DATE = F.to_date


def _charged(*codes: str) -> Column:
    return (F.col("total") > 0) & normalized_payment("payment_type").isin(*codes)


def _both(name: str) -> tuple[Column, Column]:
    """The sums of a daily count over holidays and over other dates."""
    holiday = is_holiday(F.col("date"))
    return tuple(F.coalesce(F.sum(F.when(days, F.col(name))), F.lit(0)) for days in (holiday, ~holiday))


def _days() -> tuple[Column, Column]:
    """How many holidays and other dates have any trip."""
    holiday = is_holiday(F.col("date"))
    return tuple(F.count_distinct(F.when(days, F.col("date"))) for days in (holiday, ~holiday))


def holiday_distance_shift(trips: DataFrame) -> DataFrame:
    """Daily cash and card trips per distance band on holidays and on other dates.

    ``(distance_band, holiday_trips, other_trips, holiday_mean, other_mean,
    lift)``. Means are over all dates with any trip, also those without a trip
    of the band.
    """
    counts = [F.count_if(_charged(CASH, CARD) & (distance_band() == b)).alias(f"band{b}") for b in DISTANCE_BANDS]
    daily = trips.groupBy(_DATE("pickup_ts").alias("date")).agg(*counts)
    bands = [
        F.struct(F.lit(b).alias("distance_band"), *[c.alias(n) for c, n in zip(_both(f"band{b}"), ("holiday_trips", "other_trips"))])
        for b in DISTANCE_BANDS
    ]
    days = [c.alias(n) for c, n in zip(_days(), ("holidays", "others"))]
    rows = daily.agg(F.array(*bands).alias("bands"), *days).select(F.explode("bands").alias("band"), "holidays", "others")
    means = rows.select(
        "band.*",
        share(F.col("band.holiday_trips"), F.col("holidays")).alias("holiday_mean"),
        share(F.col("band.other_trips"), F.col("others")).alias("other_mean"),
    )
    return means.where("holiday_trips + other_trips > 0").withColumn("lift", F.try_divide("holiday_mean", "other_mean"))


def published_findings_check(trips: DataFrame) -> DataFrame:
    """``(finding, base, figure, holds)``: five published findings and whether these trips confirm them.

    Disputes grow and their share of charged trips falls, and card payments
    grow, from 2010 to 2013; tips are higher in the afternoon; long trips grow
    more on holidays than short ones.
    """
    counted = {
        "charged": F.col("total") > 0,
        "disputed": _charged(DISPUTED),
        "card": _charged(CARD),
        "cash": _charged(CASH),
        "tipped": F.col("tip") > 0,
        "short": _charged(CASH, CARD) & (distance_band() == DISTANCE_BANDS[0]),
        "long": _charged(CASH, CARD) & distance_band().isin(*LONG_TRIP_BANDS),
    }
    hourly = trips.groupBy(_DATE("pickup_ts").alias("date"), F.hour("pickup_ts").alias("hour")).agg(
        *[F.count_if(c).alias(n) for n, c in counted.items()], F.sum(F.when(F.col("tip") > 0, F.col("tip"))).alias("tips")
    )

    def total(name: str, rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col(name))), F.lit(0))

    year = {y: F.year("date") == y for y in (2010, 2013)}
    afternoon = F.col("hour").between(12, 17)
    holidays, others = _days()
    lift = {}
    for name in ("short", "long"):
        on_holidays, on_others = _both(name)
        lift[name] = F.try_divide(share(on_holidays, holidays), share(on_others, others))
    card_share = [share(total("card", y), total("card", y) + total("cash", y)) for y in year.values()]
    pairs = {
        "disputes_grow": [total("disputed", y).cast("double") for y in year.values()],
        "dispute_share_falls": [share(total("disputed", y), total("charged", y)) for y in year.values()],
        "card_share_grows": card_share,
        "afternoon_tips": [share(total("tips", t), total("tipped", t)) for t in (~afternoon, afternoon)],
        "holiday_long_trips": [lift["short"], lift["long"]],
    }
    rows = [F.struct(F.lit(n).alias("finding"), a.alias("base"), b.alias("figure")) for n, (a, b) in pairs.items()]
    found = hourly.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    falls = F.col("finding") == "dispute_share_falls"
    holds = F.when(falls, F.col("figure") < F.col("base")).otherwise(F.col("figure") > F.col("base"))
    return found.withColumn("holds", holds)


_CODE_SQL = "replace(replace(upper(trim(payment_type, ' ')), 'CAS', 'CSH'), 'CRD', 'CRE')"
_COUNTED_SQL = f"""
SELECT pickup_ts::DATE AS date, total > 0 AND {_CODE_SQL} IN ('CSH', 'CRE') AS counted,
       CASE WHEN distance_mi IS NULL OR distance_mi <= 0 THEN 0 WHEN distance_mi <= 10 THEN 10
            WHEN distance_mi <= 20 THEN 20 WHEN distance_mi <= 30 THEN 30 WHEN distance_mi <= 50 THEN 50
            WHEN distance_mi <= 70 THEN 70 WHEN distance_mi <= 100 THEN 100 ELSE 200 END AS distance_band,
       strftime(pickup_ts, '%m-%d') IN ('01-01', '07-04', '12-25')
         OR (month(pickup_ts) = 11 AND isodow(pickup_ts) = 4 AND (day(pickup_ts) + 6) // 7 = 4) AS holiday
FROM trips
"""

HOLIDAY_DISTANCE_SHIFT_SQL = f"""
WITH t AS ({_COUNTED_SQL}), bands AS (
  SELECT distance_band, count(*) FILTER (WHERE holiday) AS holiday_trips,
         count(*) FILTER (WHERE NOT holiday) AS other_trips
  FROM t WHERE counted AND distance_band > 0 GROUP BY ALL
), means AS (
  SELECT *, holiday_trips / nullif((SELECT count(DISTINCT date) FROM t WHERE holiday), 0)::DOUBLE AS holiday_mean,
         other_trips / nullif((SELECT count(DISTINCT date) FROM t WHERE NOT holiday), 0)::DOUBLE AS other_mean
  FROM bands
)
SELECT distance_band::INT AS distance_band, holiday_trips, other_trips, holiday_mean, other_mean,
       holiday_mean / nullif(other_mean, 0) AS lift
FROM means
"""

PUBLISHED_FINDINGS_CHECK_SQL = f"""
WITH t AS (SELECT *, {_CODE_SQL} AS code, year(pickup_ts) AS y, hour(pickup_ts) BETWEEN 12 AND 17 AS afternoon FROM trips),
c AS ({_COUNTED_SQL}),
lifts AS (
  SELECT long, count(*) FILTER (WHERE holiday) / (SELECT count(DISTINCT date) FROM c WHERE holiday)::DOUBLE
             / (count(*) FILTER (WHERE NOT holiday) / (SELECT count(DISTINCT date) FROM c WHERE NOT holiday)::DOUBLE) AS lift
  FROM (SELECT *, distance_band >= 70 AS long FROM c WHERE counted AND distance_band IN (10, 70, 100, 200)) GROUP BY ALL
), f AS (
  SELECT 'disputes_grow' AS finding,
         (SELECT count(*) FROM t WHERE total > 0 AND code = 'DIS' AND y = 2010)::DOUBLE AS base,
         (SELECT count(*) FROM t WHERE total > 0 AND code = 'DIS' AND y = 2013)::DOUBLE AS figure
  UNION ALL SELECT 'dispute_share_falls',
         (SELECT avg((coalesce(code, '') = 'DIS')::INT) FROM t WHERE total > 0 AND y = 2010),
         (SELECT avg((coalesce(code, '') = 'DIS')::INT) FROM t WHERE total > 0 AND y = 2013)
  UNION ALL SELECT 'card_share_grows',
         (SELECT avg((code = 'CRE')::INT) FROM t WHERE total > 0 AND code IN ('CSH', 'CRE') AND y = 2010),
         (SELECT avg((code = 'CRE')::INT) FROM t WHERE total > 0 AND code IN ('CSH', 'CRE') AND y = 2013)
  UNION ALL SELECT 'afternoon_tips', (SELECT avg(tip) FROM t WHERE tip > 0 AND NOT afternoon),
         (SELECT avg(tip) FROM t WHERE tip > 0 AND afternoon)
  UNION ALL SELECT 'holiday_long_trips', (SELECT lift FROM lifts WHERE NOT long), (SELECT lift FROM lifts WHERE long)
)
SELECT *, CASE WHEN finding = 'dispute_share_falls' THEN figure < base ELSE figure > base END AS holds FROM f
"""
