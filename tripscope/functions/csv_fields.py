"""Typed fields of raw CSV lines, validated by explicit rules.

A line is split as CSV: fields are separated by commas, a double-quoted
field may contain commas and loses its quotes, and nothing is trimmed. A
field is *valid* for its type when it is empty (read as NULL) or when it
matches the textual form of the type exactly:

* integers: optional sign and digits, within the type's range;
* decimals of the trip table: optional sign, digits, at most two decimals;
* doubles: optional sign, digits with an optional fraction and exponent;
* timestamps: ``yyyy-MM-dd HH:mm:ss`` naming a real wall-clock time.

These rules are stricter than Spark's casts, which trim spaces and accept
forms such as hexadecimal or ``1d``, so that a malformed feed line is
recognized the same way whatever columns are read from it later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL_2 = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
# (position, width) of year, month, day, hour, minute and second.
_TIMESTAMP_PARTS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))
# A double-quoted section, with "" standing for one quote inside it.
_QUOTED = r'"([^"]|"")*"'


def csv_fields(line: Column, count: int) -> Column:
    """The first ``count`` fields of ``line`` as a struct ``f0 .. f<count-1>``
    of strings; missing fields are NULL, and so are empty ones."""
    schema = ", ".join(f"f{i} string" for i in range(count))
    return F.from_csv(line, schema, {"mode": "PERMISSIVE", "nullValue": "", "emptyValue": "", "escape": '"'})


def csv_field_count(line: Column) -> Column:
    """Number of fields of ``line``: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED, "")
    return F.size(F.split(unquoted, ",", -1))


def _blank_to_null(field: Column) -> Column:
    return F.when(field != "", field)


def parsed_field(field: Column, data_type: T.DataType) -> Column:
    """``field`` converted to ``data_type`` under the rules above; NULL when
    empty or invalid (use :func:`field_is_valid` to tell the two apart)."""
    text = _blank_to_null(field)
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, T.DecimalType):
        return F.when(text.rlike(_DECIMAL_2), text.try_cast(data_type))
    if isinstance(data_type, T.DoubleType):
        return F.when(text.rlike(_DOUBLE), text.try_cast(data_type))
    if isinstance(data_type, T.TimestampNTZType):
        # Fixed width once the pattern matches: read the parts by position.
        parts = [F.substring(text, start, width).cast("int") for start, width in _TIMESTAMP_PARTS]
        return F.when(text.rlike(_TIMESTAMP), F.try_make_timestamp_ntz(*parts))
    raise TypeError(f"no field rule for {data_type}")


def field_is_valid(field: Column, data_type: T.DataType, parsed: Column | None = None) -> Column:
    """True when ``field`` is empty or parses as ``data_type``; pass the
    already parsed value as ``parsed`` to avoid parsing again."""
    text = _blank_to_null(field)
    value = parsed_field(field, data_type) if parsed is None else parsed
    return text.isNull() | value.isNotNull()
