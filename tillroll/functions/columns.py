"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and never call
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a store name: U+0000 to U+0020, the set Java's String.trim removes.
STORE_PAD_CHARS = "".join(chr(code) for code in range(0x21))

# A price field: optional sign, digits, optional point and fraction digits, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A time field whose hour can be read: digits, few enough for a bigint, then a colon.
HOUR_PREFIX = r"^([0-9]{1,18}):"

# A clock time: hours, a colon, minutes, and optionally a colon and seconds, which are ignored.
CLOCK_TIME = r"^([0-9]+):([0-9]+)(:[0-9]+)?\z"

# A day and a time of day: hours up to 23, a colon, minutes, and optionally a colon and seconds.
REAL_MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"

# Only digits, the form an hour must take to be read as a number.
DIGITS = r"^[0-9]+\z"

# Label put before the hour in the hourly report.
HOUR_LABEL_PREFIX = "Stunde: "

# Pattern for amounts: two decimals, grouping every three digits, no digit required before the point.
AMOUNT_PATTERN = "#,###.00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def store_key(place: str | Column = "place") -> Column:
    """Store name with U+0000 to U+0020 removed at both ends; case, quotes and Unicode form are kept."""
    return F.btrim(_col(place), F.lit(STORE_PAD_CHARS))


def hour_of_time(time: str | Column = "time") -> Column:
    """Hour of a typed purchase: the text before the first colon, when it is only digits; else NULL."""
    head = F.substring_index(_col(time), ":", 1)
    return F.when(head.rlike(DIGITS), head.try_cast("bigint"))


def hour_prefix(time: str | Column) -> Column:
    """Hour of a raw log field: the digits that start it, when a colon follows them; else NULL."""
    digits = F.substring_index(_col(time), ":", 1)
    return F.when(_col(time).rlike(HOUR_PREFIX), digits.try_cast("bigint"))


def time_split(time: str | Column = "time") -> Column:
    """Two-character hour key: the first two characters of the time text ('09', '9:', 'ba')."""
    return F.substring(_col(time), 1, 2)


def is_clock_time(time: str | Column = "time") -> Column:
    """True for hours, colon, minutes, with optional ':seconds'; NULL for a NULL time."""
    return _col(time).rlike(CLOCK_TIME)


def _clock_parts(time: str | Column) -> tuple[Column, Column, Column]:
    """Validity, hours and minutes of a clock time. One regular expression checks the form; the numbers
    are then cut out with plain string functions."""
    t = _col(time)
    hours = F.substring_index(t, ":", 1).try_cast("bigint")
    minutes = F.substring_index(F.substring_index(t, ":", 2), ":", -1).try_cast("bigint")
    return is_clock_time(t), hours, minutes


def minute_of_day(time: str | Column = "time") -> Column:
    """Hours times 60 plus minutes for a clock time, seconds ignored; NULL otherwise, also if it
    is too large for a bigint."""
    valid, hours, minutes = _clock_parts(time)
    return F.when(valid, F.try_add(F.try_multiply(hours, F.lit(60)), minutes))


def time_decimal(time: str | Column = "time") -> Column:
    """Hours plus minutes over 60 for a clock time ('09:30:15' gives 9.5); NULL otherwise."""
    valid, hours, minutes = _clock_parts(time)
    return F.when(valid, hours + minutes / F.lit(60.0))


def is_decimal_text(text: str | Column) -> Column:
    """True when the text is a plain decimal number, possibly with an exponent."""
    return _col(text).rlike(DECIMAL_TEXT)


def format_amount(amount: str | Column) -> Column:
    """Amount as report text: two decimals rounded half-even on the binary double, apostrophes between
    thousands and no digit before the point below one (0.5 gives '.50', 1000.375 gives "1'000.38")."""
    text = F.call_function("format_number", _col(amount).cast("double"), F.lit(AMOUNT_PATTERN))
    return F.translate(text, ",", "'")


def amount_as_text(amount: str | Column) -> Column:
    """Unrounded double as text that parses back to the same value; E notation from ten million up."""
    return _col(amount).cast("double").cast("string")


def hour_label(hour: str | Column = "hour", prefix: str = HOUR_LABEL_PREFIX) -> Column:
    """Report label of an hour, the prefix followed by the unpadded number ('Stunde: 9')."""
    return F.concat(F.lit(prefix), _col(hour).cast("string"))


def cents(price: str | Column = "price") -> Column:
    """Price rounded half-up to whole cents as decimal(18,2), starting from its shortest decimal text. A price
    of 1e16 or more does not fit; in ANSI mode it fails the query instead of vanishing from a sum."""
    return _col(price).cast("decimal(18,2)")


def exact_amount(text: str | Column) -> Column:
    """A price as decimal(38,10), for sums that do not depend on the order of rows. Further decimals are rounded; in
    ANSI mode a price of 1e28 or more fails the query instead of vanishing from a sum."""
    return _col(text).cast("decimal(38,10)")


def _iso_day(text: str | Column) -> Column:
    """A day written ``DD.MM.YYYY`` as ``YYYY-MM-DD``; any other text as it is."""
    t = _col(text)
    dotted = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2))
    return F.when((F.length(t) == 10) & (F.substring(t, 3, 1) == ".") & (F.substring(t, 6, 1) == "."), dotted).otherwise(t)


def calendar_day(text: str | Column) -> Column:
    """The day written ``YYYY-MM-DD`` or ``DD.MM.YYYY``; NULL for anything else and for impossible days."""
    iso = _iso_day(text)
    return F.when(iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date"))


def sale_second(date: str | Column = "date", time: str | Column = "time") -> Column:
    """Moment of a purchase as seconds since the start of 1970 on the store's own clock, so that moments can be subtracted
    without a time zone. NULL unless the date is a real day and the time a real time of day; seconds are optional."""
    moment = F.concat(_iso_day(date), F.lit(" "), _col(time))
    # Read as universal time, which has no clock changes.
    whole = F.concat(moment, F.when(F.length(moment) < 17, ":00Z").otherwise("Z"))
    return F.unix_seconds(F.when(moment.rlike(REAL_MOMENT), whole.try_cast("timestamp")))


def moment_of(second: str | Column) -> Column:
    """The TIMESTAMP_NTZ of a moment given by ``sale_second``."""
    day = F.floor(_col(second) / 86400).cast("int")
    within = F.make_dt_interval(secs=_col(second) - day.cast("bigint") * 86400)
    return F.date_from_unix_date(day).cast("timestamp_ntz") + within


def mean_of(value: str | Column) -> Column:
    """Aggregate: the sum of the non-NULL values, as a double, over their count; NULL when there are none.
    For double input this is Spark's ``avg``; decimal input (prices in cents) is summed exactly first."""
    v = _col(value)
    return F.try_divide(F.sum(v).cast("double"), F.count(v))


def mean_of_minutes(minutes: str | Column) -> Column:
    """Mean time of day in hours from whole minutes; exact integer sums make it independent of row order."""
    m = _col(minutes)
    return F.try_divide(F.sum(m.cast("decimal(19,0)")).cast("double"), F.lit(60.0) * F.count(m))
