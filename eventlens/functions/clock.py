"""The reporting clock and UTC calendar arithmetic.

Every time-relative report takes ``as_of``; the window edges are computed here in Python
and enter the plan as literals, so Catalyst folds them, pushes the timestamp bounds into
the Parquet scan and turns the year bound into a partition filter on ``_acp_year``.
Dates and years are UTC whatever the session time zone: ``utc_date`` works on the
instant itself (microseconds since the epoch), not on a local wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Clock used when a report is run without an explicit as_of.
DEFAULT_AS_OF = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)

_MICROS_PER_DAY = 86_400_000_000


def instant(as_of=None) -> dt.datetime:
    """Normalise ``as_of`` (None, ISO string, date or datetime) to an aware UTC datetime.

    Naive values are read as UTC.
    """
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def minus_days(as_of, days: int) -> dt.datetime:
    return instant(as_of) - dt.timedelta(days=days)


def ts_lit(value) -> Column:
    """A TIMESTAMP literal for an instant."""
    return F.lit(instant(value))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def days_between(end: Column, start: Column) -> Column:
    """Calendar days from ``start`` to ``end`` (both dates)."""
    return F.datediff(end, start)


def trailing_window(
    df: DataFrame,
    as_of=None,
    days: int = 30,
    *,
    bounded: bool = False,
    year_partition: str | None = "range",
    ts: str = "timestamp",
) -> DataFrame:
    """Rows of the last ``days`` days before ``as_of``.

    The lower edge is inclusive.  Without ``bounded`` there is no upper edge, so rows
    dated after the clock count; ``bounded=True`` adds ``timestamp <= as_of`` for replays
    of a past clock.  ``year_partition`` adds a partition filter: ``"range"`` keeps
    ``_acp_year`` at or after the year the window starts in (for reports defined with
    that bound; it prunes every older partition), ``"same"`` keeps only the year of
    ``as_of`` (which cuts December rows off a window that crosses New Year), ``None``
    bounds time only, for reports that count rows whatever partition holds them.
    """
    now = instant(as_of)
    start = now - dt.timedelta(days=days)
    cond = F.col(ts) >= F.lit(start)
    if bounded:
        cond = cond & (F.col(ts) <= F.lit(now))
    if year_partition == "range":
        cond = cond & (F.col("_acp_year") >= F.lit(start.year))
    elif year_partition == "same":
        cond = cond & (F.col("_acp_year") == F.lit(now.year))
    elif year_partition is not None:
        raise ValueError(f"unknown year_partition mode {year_partition!r}")
    return df.where(cond)
