"""Column expressions shared by the reports."""

from tripscope.functions.calendar import CALENDAR_PARTS, calendar_columns, calendar_part, with_calendar
from tripscope.functions.measures import (
    decimal_mean,
    distance_band,
    plausible_speed,
    share,
    speed_bin,
    speed_mph,
    usable_for_speed,
)
from tripscope.functions.payment import normalized_payment, payment_category

__all__ = [
    "CALENDAR_PARTS",
    "calendar_columns",
    "calendar_part",
    "with_calendar",
    "decimal_mean",
    "distance_band",
    "plausible_speed",
    "share",
    "speed_bin",
    "speed_mph",
    "usable_for_speed",
    "normalized_payment",
    "payment_category",
]
