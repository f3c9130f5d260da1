"""Churn reports: silent visitors with their last known page and channel, the tier
segmentation, CRM win-back lists and the churn model's training rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import clock
from eventlens.functions.clock import days_between, utc_date
from eventlens.functions.identity import ecid
from eventlens.functions.rules import churn_tier
from eventlens.operators.latest import latest_non_null, latest_struct
from eventlens.operators.relational import filter_inactive, sort_desc
from eventlens.plans.common import REGISTRATION_EVENT_NAME, REGISTRATION_EVENT_TYPE


def last_activity(events: DataFrame) -> DataFrame:
    """Per visitor: latest timestamp and, independently, the last non-NULL page and channel."""
    rows = events.select(
        ecid().alias("ecid"),
        "timestamp",
        "_id",
        F.col("web.webPageDetails.name").alias("page"),
        F.col("channel.typeAtSource").alias("chan"),
    ).where(F.col("ecid").isNotNull())
    return rows.groupBy("ecid").agg(
        F.max("timestamp").alias("last_event_ts"),
        latest_non_null(F.col("page")).alias("last_page"),
        latest_non_null(F.col("chan")).alias("last_channel"),
    )


def inactive_visitors(
    events: DataFrame, as_of=None, lookback_days: int | None = 90, inactive_days: int = 60,
    year_partition: str | None = "range",
) -> DataFrame:
    """Visitors whose latest event in the lookback is strictly before ``as_of - inactive_days``,
    with ``days_inactive`` in calendar days.  ``lookback_days=None`` reads the whole history."""
    now = clock.instant(as_of)
    if lookback_days is None:
        scope = events.where(F.col("timestamp").isNotNull())
    else:
        scope = clock.trailing_window(events, now, lookback_days, year_partition=year_partition)
    last = filter_inactive(last_activity(scope), inactive_days, now)
    return last.withColumn("days_inactive", days_between(F.lit(now.date()), utc_date(F.col("last_event_ts"))))


def churn_segments(
    events: DataFrame, as_of=None, lookback_days: int | None = 90, inactive_days: int = 60,
    year_partition: str | None = "range",
) -> DataFrame:
    """Silent visitors with last known page and channel and a churn tier, longest silent first.

    With the default 90-day lookback and 60-day threshold every row is ``at_risk``; a
    365-day lookback or ``None`` reaches the ``churned`` and ``deeply_churned`` tiers.
    ``year_partition=None`` bounds the lookback by time only.
    """
    inactive = inactive_visitors(events, as_of, lookback_days, inactive_days, year_partition)
    return inactive.select(
        "ecid",
        "last_event_ts",
        "last_page",
        F.coalesce(F.col("last_channel"), F.lit("unknown")).alias("last_channel"),
        "days_inactive",
        churn_tier(F.col("days_inactive"), inactive_days).alias("churn_segment"),
    ).transform(lambda df: sort_desc(df, "days_inactive"))


def _churn_sql(where: str) -> str:
    return f"""
WITH r AS (
  SELECT identityMap['ECID'][1].id AS ecid, "timestamp" AS ts, _id, web.webPageDetails."name" AS page,
         channel.typeAtSource AS chan
  FROM experience_events WHERE {where}
), a AS (
  SELECT ecid, MAX(ts) AS last_event_ts,
         arg_max(page, (ts, _id, page)) FILTER (WHERE page IS NOT NULL) AS last_page,
         arg_max(chan, (ts, _id, chan)) FILTER (WHERE chan IS NOT NULL) AS last_channel
  FROM r WHERE ecid IS NOT NULL GROUP BY ecid
), d AS (
  SELECT *, CAST(DATE '2024-01-31' - CAST(timezone('UTC', last_event_ts) AS DATE) AS INTEGER) AS days_inactive
  FROM a WHERE last_event_ts < TIMESTAMPTZ '2023-12-02 00:00:00+00'
)
SELECT ecid, last_event_ts, last_page, COALESCE(last_channel, 'unknown') AS last_channel, days_inactive,
       CASE WHEN days_inactive BETWEEN 60 AND 90 THEN 'at_risk'
            WHEN days_inactive BETWEEN 91 AND 180 THEN 'churned' ELSE 'deeply_churned' END AS churn_segment
FROM d ORDER BY days_inactive DESC
"""


CHURN_SEGMENTS_SQL = _churn_sql("_acp_year >= 2023 AND \"timestamp\" >= TIMESTAMPTZ '2023-11-02 00:00:00+00'")
CHURN_SEGMENTS_FULL_TIERS_SQL = _churn_sql(
    "_acp_year >= 2023 AND \"timestamp\" >= TIMESTAMPTZ '2023-01-31 00:00:00+00'"
)
CHURN_SEGMENTS_ALL_HISTORY_SQL = _churn_sql("\"timestamp\" IS NOT NULL")


def churn_by_channel(events: DataFrame, as_of=None, lookback_days: int = 365, inactive_days: int = 60) -> DataFrame:
    """Churned visitors and their mean days inactive per last known channel and tier."""
    seg = churn_segments(events, as_of, lookback_days, inactive_days, year_partition=None)
    return seg.groupBy("last_channel", "churn_segment").agg(
        F.count(F.lit(1)).alias("visitors"), F.avg("days_inactive").alias("avg_days_inactive")
    )


CHURN_BY_CHANNEL_SQL = f"""
WITH s AS ({_churn_sql('"timestamp" >= TIMESTAMPTZ \'2023-01-31 00:00:00+00\'').replace('ORDER BY days_inactive DESC', '')})
SELECT last_channel, churn_segment, COUNT(*) AS visitors, AVG(days_inactive) AS avg_days_inactive
FROM s GROUP BY ALL
"""


def churned_customers(
    events: DataFrame, links: DataFrame, as_of=None, lookback_days: int = 365, inactive_days: int = 60
) -> DataFrame:
    """Customer links behind churned visitors, with the visitor's churn tier.

    ``links`` holds distinct ``(ecid, crmid, email_hash)``.  The churn rows are one per
    visitor, so the join is many-to-one on the churn side.
    """
    inactive = inactive_visitors(events, as_of, lookback_days, inactive_days, year_partition=None).select(
        "ecid",
        "last_event_ts",
        "days_inactive",
        churn_tier(F.col("days_inactive"), inactive_days).alias("churn_segment"),
    )
    return links.select("crmid", "ecid", "email_hash").join(inactive, "ecid").select(
        "crmid", "ecid", "email_hash", "last_event_ts", "days_inactive", "churn_segment"
    )


CHURNED_CUSTOMERS_SQL = """
WITH r AS (
  SELECT identityMap['ECID'][1].id AS ecid, "timestamp" AS ts FROM experience_events
  WHERE "timestamp" >= TIMESTAMPTZ '2023-01-31 00:00:00+00'
), a AS (SELECT ecid, MAX(ts) AS last_event_ts FROM r WHERE ecid IS NOT NULL GROUP BY ecid),
d AS (
  SELECT *, CAST(DATE '2024-01-31' - CAST(timezone('UTC', last_event_ts) AS DATE) AS INTEGER) AS days_inactive
  FROM a WHERE last_event_ts < TIMESTAMPTZ '2023-12-02 00:00:00+00'
), l AS (
  SELECT DISTINCT identityMap['ECID'][1].id AS ecid, identityMap['CRMID'][1].id AS crmid,
         identityMap['Email'][1].id AS email_hash
  FROM profile_snapshot_export
)
SELECT l.crmid, l.ecid, l.email_hash, d.last_event_ts, d.days_inactive,
       CASE WHEN days_inactive BETWEEN 60 AND 90 THEN 'at_risk'
            WHEN days_inactive BETWEEN 91 AND 180 THEN 'churned' ELSE 'deeply_churned' END AS churn_segment
FROM l JOIN d ON l.ecid = d.ecid WHERE l.crmid IS NOT NULL
"""

# Default cutoff, lookback and horizon of the churn model's rows.
TRAINING_CUTOFF = dt.datetime(2023, 12, 15, tzinfo=dt.timezone.utc)
LOOKBACK_DAYS = 90
HORIZON_DAYS = 30


def churn_training_set(
    events: DataFrame, cutoff=TRAINING_CUTOFF, lookback_days: int = LOOKBACK_DAYS, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """One row per visitor active in ``[cutoff - lookback, cutoff)``: activity features and
    ``returned`` = 1 when the visitor has a row in ``[cutoff, cutoff + horizon)``.

    Features use only rows before the cutoff; the label only rows after it.
    """
    cut = clock.instant(cutoff)
    start, end = cut - dt.timedelta(days=lookback_days), cut + dt.timedelta(days=horizon_days)
    rows = events.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))).select(
        ecid().alias("ecid"),
        "timestamp",
        "_id",
        F.col("web.webPageDetails.name").alias("page"),
        F.col("channel.typeAtSource").alias("chan"),
        ((F.col("eventType") == REGISTRATION_EVENT_TYPE) & (F.col("_myorg.eventName") == REGISTRATION_EVENT_NAME)).alias(
            "is_reg"
        ),
    ).where(F.col("ecid").isNotNull())
    before = F.col("timestamp") < F.lit(cut)
    feats = rows.groupBy("ecid").agg(
        F.count(F.when(before, F.lit(1))).alias("events_90d"),
        F.count_distinct(F.when(before, utc_date(F.col("timestamp")))).cast("int").alias("active_days_90d"),
        F.max(F.when(before, F.col("timestamp"))).alias("last_ts"),
        F.count_distinct(F.when(before, F.col("page"))).alias("distinct_pages"),
        F.max(F.when(before, latest_struct(F.col("chan")))).getField("v").alias("last_channel"),
        F.max(F.when(before, F.coalesce(F.col("is_reg"), F.lit(False)))).alias("registered"),
        F.max(F.when(~before, F.lit(1))).alias("returned"),
    )
    return feats.where(F.col("events_90d") > 0).select(
        "ecid",
        "events_90d",
        "active_days_90d",
        days_between(F.lit(cut.date()), utc_date(F.col("last_ts"))).alias("days_since_last"),
        "distinct_pages",
        F.coalesce(F.col("last_channel"), F.lit("unknown")).alias("last_channel"),
        "registered",
        F.coalesce(F.col("returned"), F.lit(0)).cast("int").alias("returned"),
    )


CHURN_TRAINING_SET_SQL = """
WITH r AS (
  SELECT identityMap['ECID'][1].id AS ecid, "timestamp" AS ts, _id, web.webPageDetails."name" AS page,
         channel.typeAtSource AS chan,
         COALESCE(eventType = 'web.formFilledOut' AND _myorg.eventName = 'user_registration', FALSE) AS is_reg
  FROM experience_events
  WHERE "timestamp" >= TIMESTAMPTZ '2023-09-16 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-01-14 00:00:00+00'
), k AS (SELECT * FROM r WHERE ecid IS NOT NULL),
b AS (SELECT * FROM k WHERE ts < TIMESTAMPTZ '2023-12-15 00:00:00+00'),
f AS (
  SELECT ecid, COUNT(*) AS events_90d,
         CAST(COUNT(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS INTEGER) AS active_days_90d,
         CAST(DATE '2023-12-15' - CAST(timezone('UTC', MAX(ts)) AS DATE) AS INTEGER) AS days_since_last,
         COUNT(DISTINCT page) AS distinct_pages,
         COALESCE(arg_max(chan, (ts, _id, chan)) FILTER (WHERE chan IS NOT NULL), 'unknown') AS last_channel,
         BOOL_OR(is_reg) AS registered
  FROM b GROUP BY ecid
)
SELECT f.*, CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.ecid = f.ecid AND k.ts >= TIMESTAMPTZ '2023-12-15 00:00:00+00')
                 THEN 1 ELSE 0 END AS returned
FROM f
"""


def visitor_survival(events: DataFrame, as_of=None, inactive_days: int = 60) -> DataFrame:
    """Share of visitors still active n weeks after their first event (a Kaplan-Meier estimate).

    A visitor has lapsed if its last event is more than ``inactive_days`` old.  One that has not
    may grow older, so it counts among those at risk up to its age, but never as lost.
    """
    now = clock.instant(as_of)
    seen = F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))
    visitors = (
        events.where(F.col("timestamp") <= F.lit(now)).groupBy(ecid().alias("ecid")).agg(
            F.floor(seen / (7 * 86_400_000_000)).cast("int").alias("week"),
            (F.max("timestamp") < F.lit(clock.minus_days(now, inactive_days))).alias("lapsed"),
        ).where("ecid is not null")
    )
    ages = visitors.groupBy("week").agg(F.count_if("lapsed").alias("lapsed"), F.count_if(~F.col("lapsed")).alias("still_active"))
    weeks = ages.agg(F.explode(F.sequence(F.lit(0), F.max("week"))).alias("week")).join(ages, "week", "left").na.fill(0)
    # From here on there is one row a week, so a single task is enough.
    from_here, until_here = (Window.partitionBy(F.lit(0)).orderBy("week").rowsBetween(*r) for r in ((0, Window.unboundedFollowing), (Window.unboundedPreceding, 0)))
    weeks = weeks.withColumn("at_risk", F.sum(F.col("lapsed") + F.col("still_active")).over(from_here))
    shares = F.collect_list(1 - F.col("lapsed") / F.col("at_risk")).over(until_here)
    return weeks.select(
        "week", "at_risk", "lapsed", "still_active", F.aggregate(shares, F.lit(1.0), lambda total, share: total * share).alias("survival")
    )


VISITOR_SURVIVAL_SQL = """
WITH v AS (
  SELECT identityMap['ECID'][1].id AS ecid, epoch_us(MIN("timestamp")) AS a, epoch_us(MAX("timestamp")) AS b
  FROM experience_events WHERE "timestamp" <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY 1
), k AS (
  SELECT CAST((b - a) // (7 * 86400000000) AS INTEGER) AS week,
         b < epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 60 DAY) AS gone
  FROM v WHERE ecid IS NOT NULL
), w AS (SELECT CAST(UNNEST(range((SELECT MAX(week) + 1 FROM k))) AS INTEGER) AS week),
c AS (
  SELECT w.week, (SELECT COUNT(*) FROM k WHERE k.week >= w.week) AS at_risk,
         (SELECT COUNT(*) FROM k WHERE k.week = w.week AND gone) AS lapsed,
         (SELECT COUNT(*) FROM k WHERE k.week = w.week AND NOT gone) AS still_active
  FROM w
)
SELECT week, at_risk, lapsed, still_active,
       (SELECT product(1 - d.lapsed / d.at_risk) FROM c d WHERE d.week <= c.week) AS survival
FROM c
"""
