"""Analysis entry points: each reads the trip table and writes its reports.

Every report is written as one CSV file. A run has a folder of its own under
``<output dir>/reports/<input tag>`` and publishes its reports together, which
replaces the previous ones for readers (:func:`report_dir`), so runs may overlap.
Each job returns ``(report, rows)``: the data rows written per report.

Where a job's reports share a fine grain, the trips are aggregated once at
that grain and every report is rolled up from the small result (kept in
memory for the job), so the trip table is scanned once per job rather than
once per report. A week, an hour or a year is a function of the date-hour
key, and exact decimal and integer sums roll up exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import calendar_columns
from tripscope.functions.measures import decimal_mean
from tripscope.operators import earnings, payments, speed, surcharge, tips, volume
from tripscope.operators.filters import cash_or_card_trips, disputed_trips, plausible_speed_trips
from tripscope.plans.reports import read_trips
from tripscope.session import output_path, source_tag
from tripscope.sources.reports import write_report
from tripscope.sources.versions import new_version, publish_version, published_versions


def _reports_root(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "reports", source_tag(data_dir))


def report_dir(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """The folder of the newest CSV file of report ``name``, or None if no job wrote it yet."""
    runs = [r for r in published_versions(spark, _reports_root(spark, data_dir)) if name in r.parts]
    return f"{runs[-1].version}/{name}" if runs else None


@contextmanager
def _kept(df: DataFrame) -> Iterator[DataFrame]:
    """Keep a small aggregate for the reports rolled up from it."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def _published(spark: SparkSession, data_dir: str, folder: str, rows: list[tuple[str, int]]) -> DataFrame:
    """Publish all reports of a run together."""
    publish_version(spark, _reports_root(spark, data_dir), folder, parts=[name for name, _ in rows])
    return spark.createDataFrame(rows, "report string, rows bigint")


def trip_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per date and hour (with header) and per ISO week (headerless)."""
    out, folder = [], new_version(_reports_root(spark, data_dir))
    with _kept(volume.trips_by_date_hour(read_trips(spark, data_dir))) as date_hour:
        out.append(("trips_by_date_hour", write_report(
            date_hour, f"{folder}/trips_by_date_hour",
            order_by=["year", "month", "day", "hour"], header=True)))
        weekly = volume.weekly_from_date_hour(date_hour, {"trips": "sum"})
        out.append(("trips_by_week", write_report(
            weekly, f"{folder}/trips_by_week", order_by=["week"])))
    return _published(spark, data_dir, folder, out)


def payment_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash and card trips and amounts per month, ordered by month, year, code."""
    order = ["month", "year", "payment_type"]
    out, folder = [], new_version(_reports_root(spark, data_dir))
    per_month = (
        cash_or_card_trips(read_trips(spark, data_dir))
        .groupBy(*calendar_columns(["year", "month"]), "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total").alias("amount"))
    )
    with _kept(per_month) as monthly:
        out.append(("payment_trips_by_month", write_report(
            monthly.select("year", "month", "payment_type", "trips"),
            f"{folder}/payment_trips_by_month", order_by=order)))
        out.append(("payment_amount_by_month", write_report(
            monthly.select("year", "month", "payment_type", "amount"),
            f"{folder}/payment_amount_by_month", order_by=order, header=True)))
    return _published(spark, data_dir, folder, out)


def dispute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disputes per hour and per month and disputed amount per month."""
    out, folder = [], new_version(_reports_root(spark, data_dir))
    fine = (
        disputed_trips(read_trips(spark, data_dir))
        .groupBy(*calendar_columns(["year", "month", "hour"]), "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total").alias("amount"))
    )
    with _kept(fine) as kept:
        hourly = kept.groupBy("hour", "payment_type").agg(F.sum("trips").alias("trips"))
        out.append(("disputes_by_hour", write_report(
            hourly, f"{folder}/disputes_by_hour", order_by=["hour"], header=True)))
        monthly = kept.groupBy("year", "month", "payment_type").agg(
            F.sum("trips").alias("trips"), F.sum("amount").cast("decimal(22,2)").alias("amount")
        )
        out.append(("disputes_by_month", write_report(
            monthly.select("year", "month", "payment_type", "trips"),
            f"{folder}/disputes_by_month", order_by=["year", "month"], header=True)))
        out.append(("disputed_amount_by_month", write_report(
            monthly.select("year", "month", "amount"),
            f"{folder}/disputed_amount_by_month", order_by=["year", "month"], header=True)))
    return _published(spark, data_dir, folder, out)


def salary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly and mean yearly driver takings (headerless).

    The yearly driver sums are the exact sums of that driver's monthly sums,
    so both reports come from one driver-month aggregate.
    """
    out, folder = [], new_version(_reports_root(spark, data_dir))
    per_driver_month = read_trips(spark, data_dir).groupBy(
        *calendar_columns(["year", "month"]), "driver_id"
    ).agg(F.sum("total").alias("earnings"))
    with _kept(per_driver_month) as kept:
        monthly = kept.groupBy("year", "month").agg(decimal_mean("earnings").alias("mean_earnings"))
        out.append(("mean_earnings_by_month", write_report(
            monthly, f"{folder}/mean_earnings_by_month", order_by=["year", "month"])))
        per_driver_year = kept.groupBy("year", "driver_id").agg(F.sum("earnings").alias("earnings"))
        yearly = per_driver_year.groupBy("year").agg(decimal_mean("earnings").alias("mean_earnings"))
        out.append(("mean_earnings_by_year", write_report(
            yearly, f"{folder}/mean_earnings_by_year", order_by=["year"])))
    return _published(spark, data_dir, folder, out)


def speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plausible speed by month and by hour, and the uncapped histogram
    (all headerless). The two means share one (year, month, hour) aggregate
    of speed sums and counts."""
    out, folder = [], new_version(_reports_root(spark, data_dir))
    trips = read_trips(spark, data_dir)
    fine = plausible_speed_trips(trips).groupBy(*calendar_columns(["year", "month", "hour"])).agg(
        F.sum("speed_mph").alias("speed_sum"), F.count(F.lit(1)).alias("n")
    )
    with _kept(fine) as kept:
        for name, keys in (("speed_by_month", ["year", "month"]), ("speed_by_hour", ["hour"])):
            means = kept.groupBy(*keys).agg((F.sum("speed_sum") / F.sum("n")).alias("mean_mph"))
            out.append((name, write_report(means, f"{folder}/{name}", order_by=keys)))
    out.append(("speed_histogram", write_report(
        speed.speed_histogram(trips), f"{folder}/speed_histogram", order_by=["speed_bin"])))
    return _published(spark, data_dir, folder, out)


def tips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip by day and hour over all trips, and drivers ranked by mean
    positive tip (in rank order)."""
    trips = read_trips(spark, data_dir)
    folder = new_version(_reports_root(spark, data_dir))
    out = [
        ("tips_by_day_hour", write_report(
            tips.tips_by_day_hour(trips), f"{folder}/tips_by_day_hour",
            order_by=["day", "hour"], header=True)),
        ("tips_by_driver", write_report(
            tips.tips_by_driver(trips), f"{folder}/tips_by_driver",
            order_by=["rank"], header=True)),
    ]
    return _published(spark, data_dir, folder, out)


def surcharge_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surcharge sums by date and hour and by ISO week (headerless)."""
    out, folder = [], new_version(_reports_root(spark, data_dir))
    fine = read_trips(spark, data_dir).groupBy(*calendar_columns(["year", "month", "day", "hour"])).agg(
        F.sum("surcharge").alias("surcharge")
    )
    with _kept(fine) as date_hour:
        out.append(("surcharge_by_date_hour", write_report(
            date_hour, f"{folder}/surcharge_by_date_hour",
            order_by=["year", "month", "day", "hour"])))
        weekly = volume.weekly_from_date_hour(date_hour, {"surcharge": "sum"}).withColumn(
            "surcharge", F.col("surcharge").cast("decimal(22,2)")
        )
        out.append(("surcharge_by_week", write_report(
            weekly, f"{folder}/surcharge_by_week", order_by=["week"])))
    return _published(spark, data_dir, folder, out)


def passenger_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total passengers by hour, day of month, month and year."""
    out, folder = [], new_version(_reports_root(spark, data_dir))
    fine = read_trips(spark, data_dir).groupBy(*calendar_columns(["year", "month", "day", "hour"])).agg(
        F.sum("passengers").cast("bigint").alias("passengers")
    )
    with _kept(fine) as date_hour:
        for name, key in (
            ("passengers_by_hour", "hour"),
            ("passengers_by_day", "day"),
            ("passengers_by_month", "month"),
            ("passengers_by_year", "year"),
        ):
            rolled = date_hour.groupBy(key).agg(F.sum("passengers").alias("passengers"))
            out.append((name, write_report(rolled, f"{folder}/{name}", order_by=[key], header=True)))
    return _published(spark, data_dir, folder, out)


def _rows_written_sql(reports: dict[str, str]) -> str:
    """Reference SQL for a job's ``(report, rows)``: each report's row count."""
    parts = [f"SELECT '{name}' AS report, count(*)::BIGINT AS rows FROM ({sql})" for name, sql in reports.items()]
    return "\nUNION ALL\n".join(parts)


TRIP_COUNT_JOB_SQL = _rows_written_sql(
    {"trips_by_date_hour": volume.TRIPS_BY_DATE_HOUR_SQL, "trips_by_week": volume.TRIPS_BY_WEEK_SQL}
)

PAYMENT_TYPE_JOB_SQL = _rows_written_sql(
    {
        "payment_trips_by_month": payments.PAYMENT_TRIPS_BY_MONTH_SQL,
        "payment_amount_by_month": payments.PAYMENT_AMOUNT_BY_MONTH_SQL,
    }
)

DISPUTE_JOB_SQL = _rows_written_sql(
    {
        "disputes_by_hour": payments.DISPUTES_BY_HOUR_SQL,
        "disputes_by_month": payments.DISPUTES_BY_MONTH_SQL,
        "disputed_amount_by_month": payments.DISPUTED_AMOUNT_BY_MONTH_SQL,
    }
)

SALARY_JOB_SQL = _rows_written_sql(
    {
        "mean_earnings_by_month": earnings.MEAN_EARNINGS_BY_MONTH_SQL,
        "mean_earnings_by_year": earnings.MEAN_EARNINGS_BY_YEAR_SQL,
    }
)

SPEED_JOB_SQL = _rows_written_sql(
    {
        "speed_by_month": speed.SPEED_BY_MONTH_SQL,
        "speed_by_hour": speed.SPEED_BY_HOUR_SQL,
        "speed_histogram": speed.SPEED_HISTOGRAM_SQL,
    }
)

TIPS_JOB_SQL = _rows_written_sql(
    {"tips_by_day_hour": tips.TIPS_BY_DAY_HOUR_SQL, "tips_by_driver": tips.TIPS_BY_DRIVER_SQL}
)

SURCHARGE_STATS_JOB_SQL = _rows_written_sql(
    {
        "surcharge_by_date_hour": surcharge.SURCHARGE_BY_DATE_HOUR_SQL,
        "surcharge_by_week": surcharge.SURCHARGE_BY_WEEK_SQL,
    }
)

PASSENGER_COUNT_JOB_SQL = _rows_written_sql(
    {
        "passengers_by_hour": surcharge.PASSENGERS_BY_HOUR_SQL,
        "passengers_by_day": surcharge.PASSENGERS_BY_DAY_SQL,
        "passengers_by_month": surcharge.PASSENGERS_BY_MONTH_SQL,
        "passengers_by_year": surcharge.PASSENGERS_BY_YEAR_SQL,
    }
)
