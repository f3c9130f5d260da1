"""Shared relational building blocks of the reports.

Each is a thin, declarative step that Catalyst plans together with its neighbours:
projections of nested paths, the event-kind and year-partition filters, two-stage
counts, the identity join, and sorts with a deterministic tiebreak.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import clock
from eventlens.functions.identity import first_identity


def project_nested(df: DataFrame, paths: Mapping[str, str | Column]) -> DataFrame:
    """Select struct paths (``"web.webReferrer.URL"``) or columns under output aliases.

    Flattening in one projection keeps an alias such as ``channel`` from shadowing a
    struct of the same name, and lets the scan read only those leaf fields.
    """
    return df.select(*[(F.col(p) if isinstance(p, str) else p).alias(a) for a, p in paths.items()])


def filter_event_kind(df: DataFrame, event_type: str, event_name: str) -> DataFrame:
    """Rows of one kind: exact ``eventType`` and exact ``_myorg.eventName``."""
    return df.where((F.col("eventType") == event_type) & (F.col("_myorg.eventName") == event_name))


def filter_year_partition(df: DataFrame, as_of=None, days: int | None = None) -> DataFrame:
    """Partition filter on ``_acp_year``: the clock's year, or every year from the start of
    a ``days`` window onwards."""
    now = clock.instant(as_of)
    if days is None:
        return df.where(F.col("_acp_year") == now.year)
    return df.where(F.col("_acp_year") >= clock.minus_days(now, days).year)


def filter_inactive(df: DataFrame, days: int, as_of=None, ts: str = "last_event_ts") -> DataFrame:
    """Rows whose aggregated latest time is strictly before ``as_of - days``."""
    return df.where(F.col(ts) < F.lit(clock.minus_days(as_of, days)))


def count_events(df: DataFrame, keys: Sequence[str], name: str = "total_events") -> DataFrame:
    """Rows per group (repeated rows count each time)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_non_null(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Non-NULL values of ``column`` per group."""
    return df.groupBy(*keys).agg(F.count(column).alias(name))


def count_unique_users(
    df: DataFrame, keys: Sequence[str], user: str = "ecid",
    users_name: str = "unique_users", rows_name: str = "total_events",
) -> DataFrame:
    """Exact distinct users and rows per group, in two stages.

    Rows are first counted per (group, user) - a hot user becomes one partial row per
    task - and users are then counted per group.  NULL users are not counted as users
    but their rows are.
    """
    per_user = df.groupBy(*keys, user).agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy(*keys).agg(F.count(user).alias(users_name), F.sum("_n").alias(rows_name))


def last_seen(df: DataFrame, key: str = "ecid", ts: str = "timestamp", name: str = "last_event_ts") -> DataFrame:
    """Latest time per key."""
    return df.groupBy(key).agg(F.max(ts).alias(name))


def join_identity(
    links: DataFrame, keyed: DataFrame, namespace: str = "ECID", key: str = "ecid", how: str = "inner"
) -> DataFrame:
    """Join link rows to rows keyed by an identity of ``namespace``.

    ``keyed`` may be raw events (the key is extracted from their ``identityMap``) or a
    table already carrying ``key`` - preferably pre-aggregated per key, so the join
    shuffles one row per identity however busy it is.  Many-to-many matches multiply,
    as a link to two customers counts for both.
    """
    if key not in keyed.columns:
        keyed = keyed.withColumn(key, first_identity(namespace))
    return links.join(keyed, key, how)


def sort_desc(df: DataFrame, key: str, *tiebreak: str) -> DataFrame:
    """Global sort, ``key`` descending, optional ascending tiebreak columns."""
    return df.orderBy(F.desc(key), *tiebreak)


def sort_multi(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the first ``n`` in that order (a top-k, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
