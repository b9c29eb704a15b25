"""Time expressions: post times, hour truncation and window labels.

All of them assume a UTC session (see ``postpulse.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of created_at once its weekday is cut off, e.g. "Mar 05 14:02:11 +0000 2024".
CREATED_AT_LAYOUT = "MMM dd HH:mm:ss Z yyyy"
CREATED_AT_LAYOUT_NO_OFFSET = "MMM dd HH:mm:ss yyyy"
# A weekday name, then a space: the part of the layout that Spark cannot parse.
_WEEKDAY_PREFIX = "^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(c: Column | str, ignore_offset: bool = False) -> Column:
    """Turn ``Mon Mar 04 04:10:00 +0000 2024`` into a timestamp.

    The weekday must be one of the seven names but may not fit the date; the offset
    is applied, so ``+0200`` gives a UTC time two hours earlier.  Null, empty,
    impossible dates and any other layout give null.  ``ignore_offset``
    reads the wall-clock time and drops the offset instead.
    """
    c = _col(c)
    if ignore_offset:
        body = F.concat(F.substring(c, 5, 16), F.substring(c, F.lit(27), F.length(c)))
        parsed = F.try_to_timestamp(body, F.lit(CREATED_AT_LAYOUT_NO_OFFSET))
    else:
        parsed = F.try_to_timestamp(F.substring(c, F.lit(5), F.length(c)), F.lit(CREATED_AT_LAYOUT))
    return F.when(c.rlike(_WEEKDAY_PREFIX), parsed)


def floor_hour(c: Column | str) -> Column:
    """The start of the UTC hour holding ``c``."""
    return F.date_trunc("hour", _col(c))


def floor_day(c: Column | str) -> Column:
    """The start of the UTC day holding ``c``, as a timestamp."""
    return F.date_trunc("day", _col(c))


def inclusive_end(window_end: Column | str) -> Column:
    """The last whole second of a half-open window ``[start, end)``."""
    return _col(window_end) - F.expr("INTERVAL 1 SECOND")


def window_csv_date(start: Column | str) -> Column:
    """CSV date part of a window: ``Mar 04 2024`` of its start, even past midnight."""
    return F.date_format(_col(start), "MMM dd yyyy")


def window_csv_time(start: Column | str, end: Column | str) -> Column:
    """CSV time part: ``04:00:00-04:59:59`` from the start and the inclusive end."""
    return F.concat(F.date_format(_col(start), "HH:mm:ss"), F.lit("-"),
                    F.date_format(inclusive_end(end), "HH:mm:ss"))


def window_heading(start: Column | str, end: Column | str) -> Column:
    """Heading label: ``Mon Mar 04 2024 04:00:00-04:59:59``."""
    return F.concat(F.date_format(_col(start), "EEE MMM dd yyyy HH:mm:ss"), F.lit("-"),
                    F.date_format(inclusive_end(end), "HH:mm:ss"))
