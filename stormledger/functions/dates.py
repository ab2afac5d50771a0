"""Date arithmetic on ``TIMESTAMP_NTZ`` values in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def utc_literal(iso_text: str) -> Column:
    """Return a timestamp literal such as ``2010-01-01``, independent of the session time zone."""
    return lit(iso_text).cast("timestamp_ntz")


def elapsed_days(start: str, end: str) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, floored (-12 hours gives -1).

    ``datediff`` counts date boundaries and ``timestampdiff`` truncates toward zero. Adding the
    interval to the Unix epoch and taking the day number gives the floor instead.
    """
    return expr(
        f"bigint(unix_date(date(TIMESTAMP_NTZ '1970-01-01' + ({end} - {start}))))"
    )


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's calendar month, as a date."""
    return expr(f"trunc(date({timestamp}), 'month')")
