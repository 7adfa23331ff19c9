"""Payment and dispute reports.

Charged trips (``total > 0``) are grouped by their normalized payment code:
cash (CSH) and card (CRE) for the payment reports, DIS for the dispute
reports. Amounts are exact decimal sums of ``total``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import calendar_columns
from tripscope.functions.payment import normalized_payment, payment_category
from tripscope.operators.filters import cash_or_card_trips, disputed_trips


def payment_trips_by_month(trips: DataFrame) -> DataFrame:
    """``(year, month, payment_type, trips)`` for cash and card."""
    return (
        cash_or_card_trips(trips)
        .groupBy(*calendar_columns(["year", "month"]), "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def payment_amount_by_month(trips: DataFrame) -> DataFrame:
    """``(year, month, payment_type, amount)`` for cash and card."""
    return (
        cash_or_card_trips(trips)
        .groupBy(*calendar_columns(["year", "month"]), "payment_type")
        .agg(F.sum("total").alias("amount"))
    )


def payment_amount_by_year(trips: DataFrame) -> DataFrame:
    """``(year, payment_type, amount)`` for cash and card."""
    return (
        cash_or_card_trips(trips)
        .groupBy(*calendar_columns(["year"]), "payment_type")
        .agg(F.sum("total").alias("amount"))
    )


def disputes_by_hour(trips: DataFrame) -> DataFrame:
    """``(hour, payment_type, trips)``; payment_type is always DIS."""
    return disputed_trips(trips).groupBy(*calendar_columns(["hour"]), "payment_type").agg(
        F.count(F.lit(1)).alias("trips")
    )


def disputes_by_month(trips: DataFrame) -> DataFrame:
    """``(year, month, payment_type, trips)``; months without disputes give no row."""
    return disputed_trips(trips).groupBy(*calendar_columns(["year", "month"]), "payment_type").agg(
        F.count(F.lit(1)).alias("trips")
    )


def disputed_amount_by_month(trips: DataFrame) -> DataFrame:
    """``(year, month, amount)`` of charged disputed trips."""
    return disputed_trips(trips).groupBy(*calendar_columns(["year", "month"])).agg(F.sum("total").alias("amount"))


def disputes_by_year(trips: DataFrame) -> DataFrame:
    """``(year, trips, amount)`` of charged disputed trips."""
    return disputed_trips(trips).groupBy(*calendar_columns(["year"])).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total").alias("amount")
    )


def payment_code_audit(trips: DataFrame) -> DataFrame:
    """Every raw payment code with its normalized code, category and trip count.

    Codes that differ only in case or padding stay separate rows; NULL is one
    row. The code is normalized after grouping, so the work per row is a
    plain count.
    """
    counted = trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    normalized = normalized_payment("payment_type")
    return counted.select(
        "payment_type",
        normalized.alias("normalized"),
        payment_category(normalized).alias("category"),
        "trips",
    )


_CODE_SQL = "replace(replace(upper(trim(payment_type, ' ')), 'CAS', 'CSH'), 'CRD', 'CRE')"

PAYMENT_TRIPS_BY_MONTH_SQL = f"""
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month,
       {_CODE_SQL} AS payment_type, count(*) AS trips
FROM trips WHERE total > 0 AND {_CODE_SQL} IN ('CSH', 'CRE') GROUP BY ALL
"""

PAYMENT_AMOUNT_BY_MONTH_SQL = f"""
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month,
       {_CODE_SQL} AS payment_type, sum(total)::DECIMAL(22,2) AS amount
FROM trips WHERE total > 0 AND {_CODE_SQL} IN ('CSH', 'CRE') GROUP BY ALL
"""

PAYMENT_AMOUNT_BY_YEAR_SQL = f"""
SELECT year(pickup_ts)::INT AS year, {_CODE_SQL} AS payment_type,
       sum(total)::DECIMAL(22,2) AS amount
FROM trips WHERE total > 0 AND {_CODE_SQL} IN ('CSH', 'CRE') GROUP BY ALL
"""

DISPUTES_BY_HOUR_SQL = f"""
SELECT hour(pickup_ts)::INT AS hour, 'DIS' AS payment_type, count(*) AS trips
FROM trips WHERE total > 0 AND {_CODE_SQL} = 'DIS' GROUP BY ALL
"""

DISPUTES_BY_MONTH_SQL = f"""
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month,
       'DIS' AS payment_type, count(*) AS trips
FROM trips WHERE total > 0 AND {_CODE_SQL} = 'DIS' GROUP BY ALL
"""

DISPUTED_AMOUNT_BY_MONTH_SQL = f"""
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month,
       sum(total)::DECIMAL(22,2) AS amount
FROM trips WHERE total > 0 AND {_CODE_SQL} = 'DIS' GROUP BY ALL
"""

DISPUTES_BY_YEAR_SQL = f"""
SELECT year(pickup_ts)::INT AS year, count(*) AS trips, sum(total)::DECIMAL(22,2) AS amount
FROM trips WHERE total > 0 AND {_CODE_SQL} = 'DIS' GROUP BY ALL
"""

PAYMENT_CODE_AUDIT_SQL = f"""
SELECT payment_type, {_CODE_SQL} AS normalized,
       CASE {_CODE_SQL} WHEN 'CSH' THEN 'cash' WHEN 'CRE' THEN 'card'
                        WHEN 'DIS' THEN 'disputed' ELSE 'other' END AS category,
       count(*) AS trips
FROM trips GROUP BY ALL
"""
