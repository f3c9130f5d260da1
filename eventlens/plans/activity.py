"""Activity reports: daily active users, event volume, rolling active visitors, the
per-visitor activity summary and the smoke sample."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import clock
from eventlens.functions.clock import utc_date
from eventlens.functions.identity import ecid, filter_identified
from eventlens.operators.latest import latest_struct
from eventlens.operators.relational import count_unique_users, filter_year_partition, limit_rows, project_nested, sort_multi
from eventlens.operators.rolling import SPANS, rolling_distinct, rolling_distinct_sketch

_DAU_KEYS = ["event_date", "device_type", "channel"]


def _dau_input(events: DataFrame, as_of, days: int, bounded: bool) -> DataFrame:
    window = clock.trailing_window(events, as_of, days, bounded=bounded)
    flat = project_nested(window, {
        "event_date": utc_date(F.col("timestamp")),
        "device_type": "device.type",
        "channel": "channel.typeAtSource",
        "ecid": ecid(),
    })
    return filter_identified(flat)


def daily_active_users(events: DataFrame, as_of=None, days: int = 30, *, bounded: bool = False) -> DataFrame:
    """Distinct identified visitors and events per day, device type and channel.

    Counted in two stages - events per (group, visitor), then visitors per group - so
    both shuffles carry partial aggregates and the distinct count stays exact.
    """
    rows = _dau_input(events, as_of, days, bounded)
    return sort_multi(count_unique_users(rows, _DAU_KEYS), [F.desc("event_date"), F.desc("unique_users")])


def daily_active_users_approx(events: DataFrame, as_of=None, days: int = 30, lg_config_k: int = 12) -> DataFrame:
    """Daily active users with HyperLogLog sketches: one shuffle, state of at most one
    sketch (a few kilobytes) per group, exact for small groups."""
    rows = _dau_input(events, as_of, days, False)
    return (
        rows.groupBy(*_DAU_KEYS)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ecid", lg_config_k)).alias("unique_users"),
             F.count(F.lit(1)).alias("total_events"))
        .orderBy(F.desc("event_date"), F.desc("unique_users"))
    )


DAILY_ACTIVE_USERS_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, device."type" AS device_type,
         channel.typeAtSource AS channel, identityMap['ECID'][1].id AS ecid
  FROM experience_events
  WHERE _acp_year >= 2024 AND "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT event_date, device_type, channel, COUNT(DISTINCT ecid) AS unique_users, COUNT(*) AS total_events
FROM r WHERE ecid IS NOT NULL GROUP BY ALL
ORDER BY event_date DESC, unique_users DESC
"""

DAILY_ACTIVE_USERS_REPLAY_SQL = DAILY_ACTIVE_USERS_SQL.replace(
    "WHERE _acp_year >= 2024 AND \"timestamp\" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'",
    "WHERE _acp_year >= 2023 AND \"timestamp\" BETWEEN TIMESTAMPTZ '2023-12-16 00:00:00+00'"
    " AND TIMESTAMPTZ '2024-01-15 00:00:00+00'",
)


def event_counts_by_type_day(events: DataFrame) -> DataFrame:
    """Events, identified events and distinct visitors per UTC day and event type."""
    rows = events.select(
        utc_date(F.col("timestamp")).alias("event_date"),
        F.col("eventType").alias("event_type"),
        ecid().alias("ecid"),
    )
    per_visitor = rows.groupBy("event_date", "event_type", "ecid").agg(F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy("event_date", "event_type").agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(F.col("ecid").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "identified_events"
        ),
        F.count("ecid").alias("visitors"),
    )


EVENT_COUNTS_BY_TYPE_DAY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, eventType AS event_type,
       COUNT(*) AS events, COUNT(identityMap['ECID'][1].id) AS identified_events,
       COUNT(DISTINCT identityMap['ECID'][1].id) AS visitors
FROM experience_events GROUP BY ALL
"""


def _active_days(events: DataFrame, as_of, days: int, longest_span: int):
    """(visitor, activity_date) rows that can count for the report dates, plus the date range."""
    today = clock.instant(as_of).date()
    first, last = today - dt.timedelta(days=days), today - dt.timedelta(days=1)
    lo = dt.datetime.combine(first - dt.timedelta(days=longest_span - 1), dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    # Time bounds only: rows count whatever year partition they were filed in.
    rows = events.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi))).select(ecid().alias("visitor"), utc_date(F.col("timestamp")).alias("activity_date"))
    return rows.where(F.col("visitor").isNotNull()), first, last


def rolling_active_users(events: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Exact daily, weekly and monthly active visitors for each of the ``days`` dates before the clock."""
    active, first, last = _active_days(events, as_of, days, max(SPANS.values()))
    return rolling_distinct(active, first, last).orderBy("activity_date")


def rolling_active_users_approx(events: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Daily, weekly and monthly active visitors from per-day HyperLogLog sketches."""
    active, first, last = _active_days(events, as_of, days, max(SPANS.values()))
    return rolling_distinct_sketch(active, first, last).orderBy("activity_date")


ROLLING_ACTIVE_USERS_SQL = """
WITH a AS (
  SELECT DISTINCT identityMap['ECID'][1].id AS ecid, CAST(timezone('UTC', "timestamp") AS DATE) AS d
  FROM experience_events WHERE "timestamp" IS NOT NULL AND identityMap['ECID'][1].id IS NOT NULL
), cal AS (
  SELECT CAST(x AS DATE) AS activity_date FROM range(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) t(x)
)
SELECT activity_date,
  (SELECT COUNT(DISTINCT ecid) FROM a WHERE d = activity_date) AS dau,
  (SELECT COUNT(DISTINCT ecid) FROM a WHERE d BETWEEN activity_date - 6 AND activity_date) AS wau,
  (SELECT COUNT(DISTINCT ecid) FROM a WHERE d BETWEEN activity_date - 29 AND activity_date) AS mau
FROM cal ORDER BY activity_date
"""


def visitor_activity_partials(events: DataFrame, keys=()) -> DataFrame:
    """Per (visitor, UTC day) partial summary; folds into ``visitor_activity_from_partials``.

    ``keys`` are extra columns of ``events`` carried as leading grouping keys.
    """
    rows = events.select(
        *keys,
        ecid().alias("ecid"),
        utc_date(F.col("timestamp")).alias("activity_date"),
        "timestamp",
        "_id",
        F.col("web.webPageDetails.name").alias("page"),
        F.col("channel.typeAtSource").alias("chan"),
        F.col("device.type").alias("dev"),
    ).where(F.col("ecid").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(*keys, "ecid", "activity_date").agg(
        F.min("timestamp").alias("first_event_ts"),
        F.max("timestamp").alias("last_event_ts"),
        F.count(F.lit(1)).alias("events"),
        F.max(latest_struct(F.col("page"))).alias("page_latest"),
        F.max(latest_struct(F.col("chan"))).alias("channel_latest"),
        F.max(latest_struct(F.col("dev"))).alias("device_latest"),
    )


def visitor_activity_from_partials(partials: DataFrame, keys=(), *, one_row_per_day: bool = False) -> DataFrame:
    """Fold per-day partials into one activity row per visitor (``keys`` lead the grouping).

    ``one_row_per_day`` says each (visitor, day) occurs once, so active days are a plain
    count; partials of several batches may repeat a day and need the distinct count.
    """
    days = F.count(F.lit(1)) if one_row_per_day else F.count_distinct("activity_date")
    return partials.groupBy(*keys, "ecid").agg(
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
        F.sum("events").cast("bigint").alias("events"),
        days.cast("int").alias("active_days"),
        F.max("page_latest").getField("v").alias("last_page"),
        F.max("channel_latest").getField("v").alias("last_channel"),
        F.max("device_latest").getField("v").alias("last_device"),
    )


def visitor_activity_rows(events: DataFrame, keys=()) -> DataFrame:
    """Identified events in the shape of activity rows, for ``fold_visitor_activity``, with the columns ``keys``."""
    value = {"page_latest": "web.webPageDetails.name", "channel_latest": "channel.typeAtSource", "device_latest": "device.type"}
    return events.select(
        *keys, ecid().alias("ecid"), F.col("timestamp").alias("first_event_ts"), F.col("timestamp").alias("last_event_ts"),
        F.lit(1).cast("long").alias("events"), F.array(utc_date(F.col("timestamp"))).alias("dates"),
        *(latest_struct(F.col(path)).alias(name) for name, path in value.items()),
    ).where("ecid is not null and first_event_ts is not null")


def fold_visitor_activity(rows: DataFrame, counts: str = "events", keys=()) -> DataFrame:
    """One activity row per visitor (and ``keys``), from events and earlier activity rows alike.

    ``counts`` names the column that says how many events a row stands for: a number, which is
    added up, or a list of numbers by batch, which is joined."""
    total = F.sum(counts) if counts == "events" else F.flatten(F.collect_list(counts))
    return rows.groupBy(*keys, "ecid").agg(
        F.min("first_event_ts").alias("first_event_ts"), F.max("last_event_ts").alias("last_event_ts"),
        total.alias(counts), F.array_distinct(F.flatten(F.collect_set("dates"))).alias("dates"),
        *(F.max(c).alias(c) for c in ("page_latest", "channel_latest", "device_latest")),
    )


def visitor_last_activity(events: DataFrame, as_of=None) -> DataFrame:
    """Per-visitor first and last event, event count, active days and last known page,
    channel and device, over events up to the clock."""
    upto = events.where(F.col("timestamp") <= clock.ts_lit(as_of))
    return visitor_activity_from_partials(visitor_activity_partials(upto), one_row_per_day=True)


VISITOR_LAST_ACTIVITY_SQL = """
WITH r AS (
  SELECT identityMap['ECID'][1].id AS ecid, "timestamp" AS ts, _id, web.webPageDetails."name" AS page,
         channel.typeAtSource AS chan, device."type" AS dev
  FROM experience_events WHERE "timestamp" <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
), k AS (SELECT * FROM r WHERE ecid IS NOT NULL)
SELECT ecid, MIN(ts) AS first_event_ts, MAX(ts) AS last_event_ts, COUNT(*) AS events,
       CAST(COUNT(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS INTEGER) AS active_days,
       arg_max(page, (ts, _id, page)) FILTER (WHERE page IS NOT NULL) AS last_page,
       arg_max(chan, (ts, _id, chan)) FILTER (WHERE chan IS NOT NULL) AS last_channel,
       arg_max(dev, (ts, _id, dev)) FILTER (WHERE dev IS NOT NULL) AS last_device
FROM k GROUP BY ecid
"""


def event_sample(events: DataFrame, as_of=None, n: int = 10, order_by=None) -> DataFrame:
    """Smoke check: up to ``n`` events of the clock's year partition (time, type, id).

    Which rows is open unless ``order_by`` names columns to take the first ``n`` by.
    """
    rows = filter_year_partition(events, as_of).select("timestamp", "eventType", "_id")
    return limit_rows(rows, n, order_by)
