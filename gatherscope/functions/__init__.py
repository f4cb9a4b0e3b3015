"""Column expressions shared by the staging tables and marts (all JVM-side)."""
from gatherscope.functions.text import (
    clean_hometown,
    strip_tags,
    topic_occurs,
    unicode_trim,
)
from gatherscope.functions.time import (
    epoch_ms_to_timestamp,
    month_start,
    weekday_name,
    whole_days_between,
    whole_hours_between,
)

__all__ = [
    "clean_hometown",
    "strip_tags",
    "topic_occurs",
    "unicode_trim",
    "epoch_ms_to_timestamp",
    "month_start",
    "weekday_name",
    "whole_days_between",
    "whole_hours_between",
]
