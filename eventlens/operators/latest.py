"""Latest known value per group.

``latest_non_null(value)`` is an aggregate: among the group's rows where ``value`` is not
NULL it takes the one with the greatest ``(timestamp, _id, value)``.  It is a plain
``max`` over a struct, so it merges partial results: Spark aggregates map-side before
the shuffle, a hot key (one automated visitor producing a tenth of all rows) costs one
partial row per task, and per-day partials can be folded again later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_struct(value: Column, ts: Column | str = "timestamp", tiebreak: Column | str = "_id") -> Column:
    """Per-row ordering key for ``latest_non_null``; NULL where the value is unknown."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    tiebreak = F.col(tiebreak) if isinstance(tiebreak, str) else tiebreak
    return F.when(value.isNotNull(), F.struct(ts.alias("t"), tiebreak.alias("i"), value.alias("v")))


def latest_non_null(value: Column, ts: Column | str = "timestamp", tiebreak: Column | str = "_id") -> Column:
    """Aggregate: last known ``value`` ordered by time, then greater tiebreak, then greater value."""
    return F.max(latest_struct(value, ts, tiebreak)).getField("v")
