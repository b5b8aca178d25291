"""Column expressions: wall-clock arithmetic and text comparison."""

from orderwatch.functions.clock import (
    add_days,
    add_hours,
    day_name,
    default_report_range,
    hour_boundaries,
    hours_between,
    minute_boundaries,
    week_begin,
)
from orderwatch.functions.text import norm_text, same_text, texts_equal

__all__ = [
    "add_days",
    "add_hours",
    "day_name",
    "default_report_range",
    "hour_boundaries",
    "hours_between",
    "minute_boundaries",
    "norm_text",
    "same_text",
    "texts_equal",
    "week_begin",
]
