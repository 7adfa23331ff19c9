"""Raw monthly feeds: parse trip and fare lines, join them, count rejects.

Feeds arrive as numbered CSV files, ``trip_data_<yyyy>_<mm>_<nnn>.csv`` with
its partner ``trip_fare_<yyyy>_<mm>_<nnn>.csv``, read into rows of
``(file_name, line_no, line)``. Line 1 of every file is a header. The source
year and month of a row come from its file name, never from its pickup time.

* Trip lines are strict: a line is kept only with exactly 14 fields, each
  empty or valid for its type; anything else is dropped, whichever columns
  are read later.
* Fare lines are permissive: every non-empty line except the header is kept,
  and a field that is missing, empty or invalid is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import in_months
from tripscope.functions.csv_fields import csv_field_count, csv_fields, field_is_valid, parsed_field
from tripscope.operators.profiles import row_fingerprint
from tripscope.schema import (
    FARE_FEED_FIELDS,
    FARE_VALUE_COLUMNS,
    JOIN_KEYS,
    PARTITION_COLUMNS,
    TRIP_COLUMNS,
    TRIP_FEED_FIELDS,
)

TRIP_FILE_PATTERN = r"trip_data_([0-9]{4})_([0-9]{2})_([0-9]+)\.csv$"
FARE_FILE_PATTERN = r"trip_fare_([0-9]{4})_([0-9]{2})_([0-9]+)\.csv$"

# Key of a trip file and its partner fare file.
FILE_PAIR_COLUMNS = ["source_year", "source_month", "file_part"]


def _file_parts(pattern: str) -> dict[str, Column]:
    name = F.col("file_name")
    return {
        "source_year": F.regexp_extract(name, pattern, 1).try_cast("int"),
        "source_month": F.regexp_extract(name, pattern, 2).try_cast("int"),
        "file_part": F.regexp_extract(name, pattern, 3).try_cast("int"),
    }


def _data_lines(lines: DataFrame) -> Column:
    """Not the header (line 1) and not empty; a line without a number is not
    the header."""
    return F.coalesce(F.col("line_no") != 1, F.lit(True)) & (F.col("line") != "")


def _computed_once(df: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """The ``columns`` of the rows where ``keep`` holds, each computed once.

    The parsed values leave through a generator. A filter on a plain
    projection would be pushed below it with every column reference replaced
    by its parsing expression, so each later condition (the ``kept`` test,
    the join's NULL-key checks) would parse the line again; filters cannot
    be pushed through a generator's output.
    """
    return df.select(F.inline(F.when(keep, F.array(F.struct(*columns)))))


def _trip_fields(lines: DataFrame) -> tuple[DataFrame, Column]:
    """Every trip line with its fields split (``_f``) and typed once (one
    column per field), and the condition for keeping it."""
    n = len(TRIP_FEED_FIELDS)
    split = lines.withColumn("_f", csv_fields(F.col("line"), n))
    typed = split.select(
        "file_name",
        "line_no",
        "line",
        "_f",
        *[parsed_field(F.col(f"_f.f{i}"), dtype).alias(name) for i, (name, dtype) in enumerate(TRIP_FEED_FIELDS)],
    )
    valid = F.lit(True)
    for i, (name, dtype) in enumerate(TRIP_FEED_FIELDS):
        valid = valid & field_is_valid(F.col(f"_f.f{i}"), dtype, parsed=F.col(name))
    kept = F.coalesce(_data_lines(lines) & (csv_field_count(F.col("line")) == n) & valid, F.lit(False))
    return typed, kept


def _parsed_trip_columns() -> list[Column]:
    return [
        F.col("file_name"),
        F.col("line_no"),
        *[F.col(name) for name, _ in TRIP_FEED_FIELDS if name != "store_flag"],
        *[c.alias(k) for k, c in _file_parts(TRIP_FILE_PATTERN).items() if k != "file_part"],
    ]


def classify_trip_lines(lines: DataFrame) -> DataFrame:
    """Every trip line as ``(file_name, line_no, kept)``: whether it is a data
    line with exactly 14 fields, each empty or valid for its type."""
    typed, kept = _trip_fields(lines)
    return typed.select("file_name", "line_no", kept.alias("kept"))


def parse_trip_feed(lines: DataFrame) -> DataFrame:
    """Kept trip lines: ``(file_name, line_no, <trip fields>, source_year, source_month)``."""
    typed, kept = _trip_fields(lines)
    return _computed_once(typed, kept, _parsed_trip_columns())


def parse_fare_feed(lines: DataFrame) -> DataFrame:
    """Fare lines other than the header and empty lines, fields parsed
    permissively: ``(file_name, line_no, <fare fields>, source_year, source_month)``.
    The payment code is kept raw, spaces and tabs included."""
    n = len(FARE_FEED_FIELDS)
    split = lines.filter(_data_lines(lines)).withColumn("_f", csv_fields(F.col("line"), n))
    parts = _file_parts(FARE_FILE_PATTERN)
    columns = [
        F.col("file_name"),
        F.col("line_no"),
        *[parsed_field(F.col(f"_f.f{i}"), dtype).alias(name) for i, (name, dtype) in enumerate(FARE_FEED_FIELDS)],
        parts["source_year"].alias("source_year"),
        parts["source_month"].alias("source_month"),
    ]
    return _computed_once(split, F.lit(True), columns)


def join_trip_fares(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Join parsed trips to parsed fares of the partner file on car, driver,
    vendor and pickup time.

    Every matching pair gives one row (two trips and two fares with one key
    give four); unmatched rows and NULL keys give none. The vendor is compared
    exactly. Output: the trip-table columns, with the source month of the
    files. A sort-merge (or adaptive shuffle-hash) join on the full key; no
    key is hot, since the key includes the pickup second.
    """
    keys = FILE_PAIR_COLUMNS + JOIN_KEYS
    trip_side = trips.withColumn("file_part", _file_parts(TRIP_FILE_PATTERN)["file_part"]).drop(
        "file_name", "line_no"
    )
    fare_side = fares.withColumn("file_part", _file_parts(FARE_FILE_PATTERN)["file_part"]).select(
        *keys, *FARE_VALUE_COLUMNS
    )
    return trip_side.join(fare_side, keys, "inner").select(*TRIP_COLUMNS)


def trip_feed_rejects(lines: DataFrame) -> DataFrame:
    """Per trip file: ``(file_name, lines, kept, dropped)`` with
    ``dropped = lines - kept - 1`` (every non-header line not kept)."""
    counted = classify_trip_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("kept").alias("kept")
    )
    return counted.withColumn("dropped", F.col("lines") - F.col("kept") - 1)


def _pairs_of(lines: DataFrame, pattern: str) -> DataFrame:
    """The file pair of every file name, with the pair's number as it is written."""
    names = lines.select("file_name").distinct()
    number = F.regexp_extract("file_name", pattern, 3).alias("file_number")
    parts = names.select(*[c.alias(k) for k, c in _file_parts(pattern).items()], number)
    return parts.where("source_month is not null and file_part is not null")


def lines_by_month(trip_lines: DataFrame, fare_lines: DataFrame) -> DataFrame:
    """The lines of both feeds with ``is_trip`` and the source year and month of their file."""
    sides = []
    for lines, pattern, is_trip in ((trip_lines, TRIP_FILE_PATTERN, True), (fare_lines, FARE_FILE_PATTERN, False)):
        month = [_file_parts(pattern)[c].alias(c) for c in PARTITION_COLUMNS]
        sides.append(lines.select("file_name", "line_no", "line", F.lit(is_trip).alias("is_trip"), *month))
    return sides[0].unionAll(sides[1])


def feed_match_audit(trip_lines: DataFrame, fare_lines: DataFrame) -> DataFrame:
    """Per pair of trip and fare files, what joining them loses and multiplies.

    ``(source_year, source_month, file_number, trip_rows, fare_rows,
    lost_trips, lost_fares, repeated_trips, joined_rows)``, also for files
    without a partner or without a row that parses. Rows are only counted per
    join key, so pairs are never formed however often a key repeats, and a
    repeated line is combined before the shuffle.
    """
    sides = []
    for rows, pattern, is_trip in (
        (parse_trip_feed(trip_lines), TRIP_FILE_PATTERN, 1),
        (parse_fare_feed(fare_lines), FARE_FILE_PATTERN, 0),
    ):
        pair = [c.alias(k) for k, c in _file_parts(pattern).items()]
        sides.append(rows.select(*pair, *JOIN_KEYS, F.lit(is_trip).alias("trip"), F.lit(1 - is_trip).alias("fare")))
    matches = F.lit(True)
    for key in JOIN_KEYS:
        matches = matches & F.col(key).isNotNull()
    keys = sides[0].unionByName(sides[1]).groupBy(*FILE_PAIR_COLUMNS, *JOIN_KEYS).agg(
        F.sum("trip").alias("trips"), F.sum("fare").alias("fares")
    )
    # A key with a missing part matches nothing.
    partners = {side: F.when(matches, F.col(side)).otherwise(0) for side in ("trips", "fares")}
    counts = keys.groupBy(*FILE_PAIR_COLUMNS).agg(
        F.sum("trips").alias("trip_rows"),
        F.sum("fares").alias("fare_rows"),
        F.sum(F.when(partners["fares"] == 0, F.col("trips"))).alias("lost_trips"),
        F.sum(F.when(partners["trips"] == 0, F.col("fares"))).alias("lost_fares"),
        F.sum(F.when(partners["fares"] > 1, F.col("trips"))).alias("repeated_trips"),
        F.sum(F.col("trips") * partners["fares"]).alias("joined_rows"),
    )
    files = _pairs_of(trip_lines, TRIP_FILE_PATTERN).unionByName(_pairs_of(fare_lines, FARE_FILE_PATTERN))
    files = files.groupBy(*FILE_PAIR_COLUMNS).agg(F.max("file_number").alias("file_number"))
    measures = [F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns if c not in FILE_PAIR_COLUMNS]
    return files.join(counts, FILE_PAIR_COLUMNS, "left").select("source_year", "source_month", "file_number", *measures)


def redelivery_preview(stored: DataFrame, delivered: DataFrame, months: Sequence[tuple[int, int]]) -> DataFrame:
    """Per delivered month, what an ingest would change in the stored trips.

    ``(source_year, source_month, stored_trips, delivered_trips,
    unchanged_trips, stored_amount, delivered_amount)``. A row stored m times
    and delivered n times is unchanged min(m, n) times. Rows are compared by a
    digest of all columns, so they are combined before the shuffle.
    """
    sides = []
    for trips, is_stored in ((stored, 1), (delivered, 0)):
        sides.append(
            trips.where(in_months(*PARTITION_COLUMNS, months))
            .groupBy(*PARTITION_COLUMNS, row_fingerprint(TRIP_COLUMNS).alias("row"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("amount"))
            .withColumn("is_stored", F.lit(is_stored))
        )
    old, new = F.col("is_stored") == 1, F.col("is_stored") == 0
    rows = sides[0].unionByName(sides[1]).groupBy(*PARTITION_COLUMNS, "row").agg(
        F.coalesce(F.sum(F.when(old, F.col("n"))), F.lit(0)).alias("stored"),
        F.coalesce(F.sum(F.when(new, F.col("n"))), F.lit(0)).alias("delivered"),
        F.sum(F.when(old, F.col("amount"))).alias("stored_amount"),
        F.sum(F.when(new, F.col("amount"))).alias("delivered_amount"),
    )
    counts = rows.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("stored").alias("stored_trips"),
        F.sum("delivered").alias("delivered_trips"),
        F.sum(F.least("stored", "delivered")).alias("unchanged_trips"),
        F.sum("stored_amount").cast("decimal(22,2)").alias("stored_amount"),
        F.sum("delivered_amount").cast("decimal(22,2)").alias("delivered_amount"),
    )
    named = stored.sparkSession.createDataFrame(list(months), "source_year int, source_month int")
    found = named.join(counts, PARTITION_COLUMNS, "left")
    return found.fillna(0, ["stored_trips", "delivered_trips", "unchanged_trips"])


# Reference SQL for the feed queries, built from the same field rules.
_SQL_SPLIT = """list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
    lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""

_SQL_PATTERNS = {
    "integer": "[+-]?[0-9]+",
    "decimal": "[+-]?([0-9]+(\\.[0-9]{0,2})?|\\.[0-9]{1,2})",
    "double": "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]",
}


def _sql_typed(position: int, dtype) -> str:
    text = f"nullif(f[{position}], '')"
    name = dtype.simpleString()
    if name == "string":
        return text
    if name in ("bigint", "int"):
        target = "BIGINT" if name == "bigint" else "INTEGER"
        pattern = _SQL_PATTERNS["integer"]
        return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {target}) END"
    if name.startswith("decimal"):
        pattern = _SQL_PATTERNS["decimal"]
        return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DECIMAL(12,2)) END"
    if name == "double":
        return f"CASE WHEN regexp_full_match({text}, '{_SQL_PATTERNS['double']}') THEN TRY_CAST({text} AS DOUBLE) END"
    if name == "timestamp_ntz":
        return (
            f"CASE WHEN regexp_full_match({text}, '{_SQL_PATTERNS['timestamp']}') "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"
        )
    raise TypeError(name)


def _sql_file_part(pattern: str, group: int) -> str:
    return f"TRY_CAST(regexp_extract(file_name, '{pattern}', {group}) AS INTEGER)"


_TRIP_TYPED_SQL = ",\n       ".join(
    f"{_sql_typed(i + 1, dtype)} AS {name}" for i, (name, dtype) in enumerate(TRIP_FEED_FIELDS)
)
_TRIP_VALID_SQL = " AND ".join(
    f"(nullif(f[{i + 1}], '') IS NULL OR {name} IS NOT NULL)" for i, (name, _) in enumerate(TRIP_FEED_FIELDS)
)
_TRIP_OUT = [name for name, _ in TRIP_FEED_FIELDS if name != "store_flag"]

_TRIP_CLASSIFIED_SQL = f"""
WITH split AS (SELECT file_name, line_no, line, {_SQL_SPLIT} AS f FROM trip_feed_lines),
typed AS (SELECT file_name, line_no, line, f,
       {_TRIP_TYPED_SQL}
  FROM split)
SELECT file_name, line_no, {", ".join(_TRIP_OUT)},
       {_sql_file_part(TRIP_FILE_PATTERN, 1)} AS source_year,
       {_sql_file_part(TRIP_FILE_PATTERN, 2)} AS source_month,
       {_sql_file_part(TRIP_FILE_PATTERN, 3)} AS file_part,
       coalesce(line_no <> 1, true) AND line <> '' AND len(f) = {len(TRIP_FEED_FIELDS)} AND {_TRIP_VALID_SQL} AS kept
FROM typed
"""

PARSE_TRIP_FEED_SQL = f"""
SELECT file_name, line_no, {", ".join(_TRIP_OUT)}, source_year, source_month
FROM ({_TRIP_CLASSIFIED_SQL}) WHERE kept
"""

_FARE_PARSED_SQL = f"""
WITH split AS (SELECT file_name, line_no, line, {_SQL_SPLIT} AS f FROM fare_feed_lines
               WHERE coalesce(line_no <> 1, true) AND line <> '')
SELECT file_name, line_no,
       {", ".join(f"{_sql_typed(i + 1, dtype)} AS {name}" for i, (name, dtype) in enumerate(FARE_FEED_FIELDS))},
       {_sql_file_part(FARE_FILE_PATTERN, 1)} AS source_year,
       {_sql_file_part(FARE_FILE_PATTERN, 2)} AS source_month,
       {_sql_file_part(FARE_FILE_PATTERN, 3)} AS file_part
FROM split
"""

PARSE_FARE_FEED_SQL = f"""
SELECT file_name, line_no, {", ".join(name for name, _ in FARE_FEED_FIELDS)}, source_year, source_month
FROM ({_FARE_PARSED_SQL})
"""

JOIN_TRIP_FARES_SQL = f"""
SELECT {", ".join(f"t.{c}" for c in _TRIP_OUT)}, {", ".join(f"f.{c}" for c in FARE_VALUE_COLUMNS)},
       t.source_year, t.source_month
FROM ({_TRIP_CLASSIFIED_SQL}) t
JOIN ({_FARE_PARSED_SQL}) f
  ON t.source_year = f.source_year AND t.source_month = f.source_month AND t.file_part = f.file_part
 AND t.car_id = f.car_id AND t.driver_id = f.driver_id AND t.vendor = f.vendor AND t.pickup_ts = f.pickup_ts
WHERE t.kept
"""

TRIP_FEED_REJECTS_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kept) AS kept,
       count(*) - count(*) FILTER (WHERE kept) - 1 AS dropped
FROM ({_TRIP_CLASSIFIED_SQL}) GROUP BY ALL
"""

INGEST_MONTHLY_FEEDS_SQL = f"""
WITH delivered AS (
  SELECT DISTINCT {_sql_file_part(TRIP_FILE_PATTERN, 1)} AS y, {_sql_file_part(TRIP_FILE_PATTERN, 2)} AS m
  FROM trip_feed_lines
)
SELECT {", ".join(TRIP_COLUMNS)} FROM trips
WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.y = trips.source_year AND d.m = trips.source_month)
UNION ALL
SELECT * FROM ({JOIN_TRIP_FARES_SQL})
"""

# The audit counts real matches: an outer join of the parsed rows, each with a number of its own.
FEED_MATCH_AUDIT_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS id, * FROM ({_TRIP_CLASSIFIED_SQL}) WHERE kept),
f AS (SELECT row_number() OVER () AS id, * FROM ({_FARE_PARSED_SQL})),
pairs AS (
  SELECT t.id AS t_id, f.id AS f_id, t.source_year, t.source_month, t.file_part FROM t JOIN f
    ON t.source_year = f.source_year AND t.source_month = f.source_month AND t.file_part = f.file_part
   AND t.car_id = f.car_id AND t.driver_id = f.driver_id AND t.vendor = f.vendor AND t.pickup_ts = f.pickup_ts
), partners AS (SELECT t_id, count(*) AS n FROM pairs GROUP BY ALL),
files AS (
  SELECT DISTINCT {_sql_file_part(TRIP_FILE_PATTERN, 1)} AS y, {_sql_file_part(TRIP_FILE_PATTERN, 2)} AS m,
         regexp_extract(file_name, '{TRIP_FILE_PATTERN}', 3) AS number FROM trip_feed_lines
  UNION
  SELECT DISTINCT {_sql_file_part(FARE_FILE_PATTERN, 1)}, {_sql_file_part(FARE_FILE_PATTERN, 2)},
         regexp_extract(file_name, '{FARE_FILE_PATTERN}', 3) FROM fare_feed_lines
)
SELECT y AS source_year, m AS source_month, number AS file_number,
  (SELECT count(*) FROM t WHERE (source_year, source_month, file_part) = (y, m, number::INT)) AS trip_rows,
  (SELECT count(*) FROM f WHERE (source_year, source_month, file_part) = (y, m, number::INT)) AS fare_rows,
  (SELECT count(*) FROM t WHERE (source_year, source_month, file_part) = (y, m, number::INT)
      AND id NOT IN (SELECT t_id FROM pairs)) AS lost_trips,
  (SELECT count(*) FROM f WHERE (source_year, source_month, file_part) = (y, m, number::INT)
      AND id NOT IN (SELECT f_id FROM pairs)) AS lost_fares,
  (SELECT count(*) FROM t JOIN partners p ON t.id = p.t_id AND p.n > 1
    WHERE (source_year, source_month, file_part) = (y, m, number::INT)) AS repeated_trips,
  (SELECT count(*) FROM pairs WHERE (source_year, source_month, file_part) = (y, m, number::INT)) AS joined_rows
FROM files
"""

REDELIVERY_PREVIEW_SQL = f"""
WITH delivered AS (SELECT * FROM ({JOIN_TRIP_FARES_SQL})),
months AS (
  SELECT DISTINCT {_sql_file_part(TRIP_FILE_PATTERN, 1)} AS y, {_sql_file_part(TRIP_FILE_PATTERN, 2)} AS m
  FROM trip_feed_lines
), unchanged AS (SELECT {", ".join(TRIP_COLUMNS)} FROM trips INTERSECT ALL SELECT * FROM delivered)
SELECT y AS source_year, m AS source_month,
  (SELECT count(*) FROM trips WHERE (source_year, source_month) = (y, m)) AS stored_trips,
  (SELECT count(*) FROM delivered WHERE (source_year, source_month) = (y, m)) AS delivered_trips,
  (SELECT count(*) FROM unchanged WHERE (source_year, source_month) = (y, m)) AS unchanged_trips,
  (SELECT sum(total)::DECIMAL(22,2) FROM trips WHERE (source_year, source_month) = (y, m)) AS stored_amount,
  (SELECT sum(total)::DECIMAL(22,2) FROM delivered WHERE (source_year, source_month) = (y, m)) AS delivered_amount
FROM months
"""
