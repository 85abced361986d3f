"""ISO-8601 time text as it arrives from the timing API.

Two readings exist. The warehouse keeps the wall clock as written (the offset is dropped), while
replay needs the instant (the offset is honoured). Both return zone-less timestamps so the result
never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What counts as ISO-8601: a date, perhaps with a time, and that perhaps with Z or an offset.
_ISO = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?\z"
# Trailing UTC offset of an ISO-8601 date-time: sign, hours and optional minutes.
_OFFSET = r"[T ][0-9:.,]*([+-])([0-9]{2}):?([0-9]{2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time(text: str | Column, *, strict: bool = True) -> Column:
    """Wall clock as written, offset or ``Z`` dropped (``13:03:35+04:00`` gives 13:03:35).

    NULL or empty text gives NULL. Other text that is not ISO-8601 fails the job, as a strict
    cast should: a silent NULL would hide a broken feed. A running stream must outlive one bad message,
    though; without ``strict`` such text gives NULL too.
    """
    c = _col(text)
    if not strict:
        return F.when(c.rlike(_ISO), c.try_cast("timestamp_ntz"))
    strange = F.raise_error(F.concat(F.lit("not an ISO-8601 time: "), c)).cast("timestamp_ntz")
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("timestamp_ntz"))
        .when(c.rlike(_ISO), c.cast("timestamp_ntz"))
        .otherwise(strange)
    )


def utc_time(text: str | Column, *, strict: bool = True) -> Column:
    """The instant the text names, as a zone-less UTC timestamp (``13:03:35+04:00`` gives 09:03:35).

    Text without an offset is taken as UTC. Invalid text fails the job, or gives NULL without ``strict``, as in :func:`wall_time`.
    """
    c = _col(text)
    sign = F.regexp_extract(c, _OFFSET, 1)
    hours = F.regexp_extract(c, _OFFSET, 2)
    minutes = F.regexp_extract(c, _OFFSET, 3)
    offset_minutes = F.when(sign == "", F.lit(0)).otherwise(
        F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
        * (hours.cast("int") * 60 + F.coalesce(F.nullif(minutes, F.lit("")).cast("int"), F.lit(0)))
    )
    return wall_time(c, strict=strict) - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
