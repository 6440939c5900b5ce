"""Date and time-zone expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_MICROS_PER_DAY = 86_400_000_000


def local_date(instant: str | Column, tz: str | Column) -> Column:
    """Calendar date of an instant on the wall clock of time zone ``tz``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant; the day number is then taken from the shifted microseconds, so
    the result does not depend on the session time zone.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(_col(instant), _col(tz)))
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MICROS_PER_DAY)).cast("int"))


def end_of_local_date(day: str | Column, tz: str | Column) -> Column:
    """Instant of the midnight that ends ``day`` in time zone ``tz``.

    The next day's midnight is built as wall-clock microseconds and read in
    ``tz`` by ``to_utc_timestamp``; no session time zone is involved.
    """
    next_midnight = F.timestamp_micros(F.unix_date(F.date_add(_col(day), 1)).cast("long") * F.lit(_MICROS_PER_DAY))
    return F.to_utc_timestamp(next_midnight, _col(tz))


def late_deadline(day: str | Column, tz: str | Column, lateness_hours: int) -> Column:
    """Last instant a line of local ``day`` may arrive and still count."""
    return end_of_local_date(day, tz) + F.make_dt_interval(F.lit(0), F.lit(lateness_hours))


def date_range(spark, start: str | Column, days: int):
    """``days`` consecutive dates from ``start``: one row each, column ``date``.

    The rows are generated on the cluster from ``spark.range``; ``days`` bounds
    their number, so the result may be broadcast in joins.
    """
    start_col = F.lit(start).cast("date") if isinstance(start, str) else start
    return spark.range(int(days)).select(F.date_add(start_col, F.col("id").cast("int")).alias("date"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
