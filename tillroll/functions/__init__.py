"""Column expressions: store keys, hour keys, clock times, number checks and report formats."""

from tillroll.functions.columns import (
    AMOUNT_PATTERN,
    CLOCK_TIME,
    DECIMAL_TEXT,
    HOUR_LABEL_PREFIX,
    HOUR_PREFIX,
    STORE_PAD_CHARS,
    amount_as_text,
    cents,
    format_amount,
    hour_label,
    hour_of_time,
    hour_prefix,
    is_clock_time,
    is_decimal_text,
    mean_of,
    mean_of_minutes,
    minute_of_day,
    store_key,
    time_decimal,
    time_split,
)

__all__ = [
    "AMOUNT_PATTERN",
    "CLOCK_TIME",
    "DECIMAL_TEXT",
    "HOUR_LABEL_PREFIX",
    "HOUR_PREFIX",
    "STORE_PAD_CHARS",
    "amount_as_text",
    "cents",
    "format_amount",
    "hour_label",
    "hour_of_time",
    "hour_prefix",
    "is_clock_time",
    "is_decimal_text",
    "mean_of",
    "mean_of_minutes",
    "minute_of_day",
    "store_key",
    "time_decimal",
    "time_split",
]
