"""Small column helpers shared by the layer jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.contract import STAMP
from brewlake.session import run_started_at

INT_MAX = 2_147_483_647
INT_MIN = -2_147_483_648


def stamp(df: DataFrame, at: dt.datetime | None = None, name: str = STAMP) -> DataFrame:
    """Append one ingestion timestamp, the same value on every row of a write.

    The default is the run's start, read once on the driver and put into the plan as a literal,
    so the value cannot change when the rows are recomputed (a retried task, a second action).
    A later layer calls this again and gets its own stamp.  A time without a zone is UTC.
    """
    when = at if at is not None else run_started_at()
    if isinstance(when, dt.datetime) and when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)  # or it would be read in the driver's time zone
    return df.withColumn(name, F.lit(when).cast("timestamp"))


def date_path(c: Column | str) -> Column:
    """A date as its zero-padded ``yyyy/MM/dd`` folder path."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy/MM/dd")


def to_int_checked(c: Column | str) -> Column:
    """Narrow a 64-bit count to INT; a value out of range raises instead of wrapping."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        c.isNotNull() & ((c > INT_MAX) | (c < INT_MIN)),
        F.raise_error(F.concat(F.lit("count does not fit a 32-bit integer: "), c.cast("string"))),
    ).otherwise(c).cast("int")
