"""Date and time column functions.

Invoice dates arrive as text in several layouts.  Parsing checks the text's
shape with one regular expression, rewrites the fields into ISO order and
lets Spark's own text-to-timestamp conversion read them; a layout only wins
when it yields a real calendar timestamp.  Everything stays inside Spark's
expression engine (no Python per row) and does not depend on the session
time zone, because the result is a timestamp without zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted invoice date layouts, tried in this order (first valid wins).
INVOICE_DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy-MM-dd",
    "M/d/yyyy HH:mm",
    "d/M/yyyy HH:mm",
    "yyyy/M/d HH:mm:ss",
)

# Shapes of the layouts above.  The ISO shapes (the first three layouts) and
# the two slash shapes cannot be confused, so the character after the first
# four tells which one to check; the two day/month orders share one shape.
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"
_YEAR_FIRST_SLASH_SHAPE = r"^\d{4}/\d{1,2}/\d{1,2} \d{2}:\d{2}:\d{2}$"
_DAY_MONTH_SLASH_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}$"
_SEPARATORS = "[/ :]"


def _as_timestamp(iso_text: Column) -> Column:
    # Spark's text-to-timestamp conversion checks the calendar (no 30 February,
    # no hour 24, no second 60) and gives NULL when the value does not exist.
    return iso_text.try_cast("timestamp_ntz")


def _iso(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    return _as_timestamp(
        F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), hour, F.lit(":"), minute, F.lit(":"), second)
    )


def _assemble(text: Column, part: Column) -> Column:
    def p(i: int) -> Column:
        return F.try_element_at(part, F.lit(i))

    zero = F.lit("00")
    month_first = _iso(p(3), p(1), p(2), p(4), p(5), zero)
    day_first = _iso(p(3), p(2), p(1), p(4), p(5), zero)
    year_first = _iso(p(1), p(2), p(3), p(4), p(5), p(6))
    fifth = F.substring(text, 5, 1)
    return (
        F.when((fifth == "-") & text.rlike(_ISO_SHAPE), _as_timestamp(text))
        .when((fifth == "/") & text.rlike(_YEAR_FIRST_SLASH_SHAPE), year_first)
        .when(text.rlike(_DAY_MONTH_SLASH_SHAPE), F.coalesce(month_first, day_first))
    )


def parse_timestamp(text_col: Column | str) -> Column:
    """Timestamp (without zone) read from the first layout that fits, else NULL."""
    text = F.trim(F.col(text_col) if isinstance(text_col, str) else text_col)
    return _assemble(text, F.split(text, _SEPARATORS))


def parse_status(text_col: Column | str, parsed: Column) -> Column:
    """'ok' when parsed, 'null' for NULL or blank text, 'bad' otherwise."""
    text = F.col(text_col) if isinstance(text_col, str) else text_col
    return (
        F.when(parsed.isNotNull(), F.lit("ok"))
        .when(text.isNull() | (F.trim(text) == ""), F.lit("null"))
        .otherwise(F.lit("bad"))
    )


def weekday_name(date_col: Column) -> Column:
    """Full English day name, 'Monday' .. 'Sunday'."""
    return F.date_format(date_col, "EEEE")


def timestamp_literal(value) -> Column:
    """A timestamp-without-zone literal that keeps the wall-clock value as given.

    Going through ISO text avoids any conversion by the Python process's or
    the session's time zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
