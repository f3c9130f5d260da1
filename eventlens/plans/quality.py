"""Data-quality reports over the event table and the flat analytics projection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import clock
from eventlens.functions.clock import utc_date, utc_year
from eventlens.functions.identity import crmid, ecid, email_hash, first_identity


def partition_year_check(events: DataFrame) -> DataFrame:
    """(partition year, event year) pairs that disagree or are missing, with row counts.

    ``later_partition`` is true for rows filed in a later year's partition (late
    arrivals, harmless to year-range filters) and false for an earlier one.
    """
    rows = events.select(F.col("_acp_year").alias("acp_year"), utc_year(F.col("timestamp")).alias("event_year"))
    bad = rows.where(F.col("acp_year").isNull() | F.col("event_year").isNull() | (F.col("acp_year") != F.col("event_year")))
    return bad.groupBy("acp_year", "event_year").agg(F.count(F.lit(1)).alias("rows")).select(
        "acp_year", "event_year", "rows", (F.col("acp_year") > F.col("event_year")).alias("later_partition")
    )


PARTITION_YEAR_CHECK_SQL = """
WITH r AS (SELECT _acp_year AS acp_year, CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS event_year FROM experience_events)
SELECT acp_year, event_year, COUNT(*) AS rows, acp_year > event_year AS later_partition
FROM r WHERE acp_year IS NULL OR event_year IS NULL OR acp_year <> event_year GROUP BY ALL
"""


def event_fingerprint(events: DataFrame):
    """A digest of all columns of an event; the map counts as its entry list, in stored order."""
    exact = {"identityMap": F.map_entries("identityMap"), "timestamp": F.unix_micros("timestamp")}
    return F.md5(F.to_json(F.struct(*[exact.get(c, F.col(c)).alias(c) for c in events.columns])))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, distinct versions, first and last time.

    ``versions = 1`` is an exact re-delivery.  Only id, time and a digest of the rest are
    shuffled; identical copies collapse before they are, then each id is summed up.
    """
    slim = events.select("_id", "timestamp", event_fingerprint(events).alias("version"))
    per_version = slim.groupBy("_id", "version").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    return (
        per_version.groupBy("_id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("lo").alias("first_ts"),
            F.max("hi").alias("last_ts"),
        )
        .where(F.col("copies") > 1)
    )


DUPLICATE_EVENT_REPORT_SQL = """
WITH v AS (
  SELECT _id, COUNT(*) AS n, MIN("timestamp") AS lo, MAX("timestamp") AS hi
  FROM experience_events
  GROUP BY _id, "timestamp", eventType, CAST(map_entries(identityMap) AS VARCHAR), CAST(web AS VARCHAR),
           CAST(placeContext AS VARCHAR), CAST(device AS VARCHAR), CAST(environment AS VARCHAR),
           CAST(channel AS VARCHAR), CAST(_myorg AS VARCHAR), _acp_year
)
SELECT _id, SUM(n)::BIGINT AS copies, COUNT(*) AS versions, MIN(lo) AS first_ts, MAX(hi) AS last_ts
FROM v GROUP BY _id HAVING SUM(n) > 1
"""


def future_event_report(events: DataFrame, as_of=None) -> DataFrame:
    """Events dated after the clock, per UTC day: rows, distinct visitors, latest time."""
    now = clock.instant(as_of)
    future = events.where(F.col("timestamp") > F.lit(now))
    per_visitor = (
        future.select(utc_date(F.col("timestamp")).alias("event_date"), ecid().alias("ecid"), "timestamp")
        .groupBy("event_date", "ecid")
        .agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("hi"))
    )
    return per_visitor.groupBy("event_date").agg(
        F.sum("n").alias("rows"), F.count("ecid").alias("visitors"), F.max("hi").alias("max_ts")
    )


FUTURE_EVENT_REPORT_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, COUNT(*) AS rows,
       COUNT(DISTINCT identityMap['ECID'][1].id) AS visitors, MAX("timestamp") AS max_ts
FROM experience_events WHERE "timestamp" > TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL
"""


def identity_coverage(events: DataFrame) -> DataFrame:
    """Per UTC day: events, identified events and why the others carry no visitor id."""
    im = F.col("identityMap")
    arr = im.getItem("ECID")
    identified = ecid().isNotNull()
    null_map = im.isNull()
    no_key = ~F.map_contains_key(im, F.lit("ECID"))
    empty = arr.isNull() | (F.size(arr) == 0)
    reason = (
        F.when(identified, "identified")
        .when(null_map, "null_map")
        .when(no_key, "no_ecid_key")
        .when(empty, "empty_ecid")
        .otherwise("null_first_id")
    )
    rows = events.select(utc_date(F.col("timestamp")).alias("event_date"), reason.alias("reason"))

    def n(label):
        return F.count(F.when(F.col("reason") == label, F.lit(1))).alias(label)

    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        n("identified"), n("null_map"), n("no_ecid_key"), n("empty_ecid"), n("null_first_id"),
    )


IDENTITY_COVERAGE_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
    CASE WHEN identityMap['ECID'][1].id IS NOT NULL THEN 'identified'
         WHEN identityMap IS NULL THEN 'null_map'
         WHEN NOT list_contains(map_keys(identityMap), 'ECID') THEN 'no_ecid_key'
         WHEN identityMap['ECID'] IS NULL OR len(identityMap['ECID']) = 0 THEN 'empty_ecid'
         ELSE 'null_first_id' END AS reason
  FROM experience_events
)
SELECT event_date, COUNT(*) AS total_events,
  COUNT(*) FILTER (WHERE reason = 'identified') AS identified,
  COUNT(*) FILTER (WHERE reason = 'null_map') AS null_map,
  COUNT(*) FILTER (WHERE reason = 'no_ecid_key') AS no_ecid_key,
  COUNT(*) FILTER (WHERE reason = 'empty_ecid') AS empty_ecid,
  COUNT(*) FILTER (WHERE reason = 'null_first_id') AS null_first_id
FROM r GROUP BY ALL
"""


def flatten_events(events: DataFrame) -> DataFrame:
    """One wide row per event with the visitor, customer and email identities pulled out."""
    return events.select(
        "_id",
        F.col("timestamp").alias("event_ts"),
        utc_date(F.col("timestamp")).alias("event_date"),
        F.col("_acp_year").alias("acp_year"),
        F.col("eventType").alias("event_type"),
        ecid().alias("ecid"),
        first_identity("ECID", "primary").alias("ecid_primary"),
        crmid().alias("crmid"),
        email_hash().alias("email_hash"),
        F.col("web.webReferrer.URL").alias("referrer_url"),
        F.col("web.webPageDetails.name").alias("page_name"),
        F.col("placeContext.geo.countryCode").alias("country_code"),
        F.col("device.type").alias("device_type"),
        F.col("environment.browserDetails.userAgent").alias("user_agent"),
        F.col("channel.typeAtSource").alias("channel"),
        F.col("_myorg.eventName").alias("event_name"),
        F.col("_myorg.marketing.utmSource").alias("utm_source"),
        F.col("_myorg.marketing.utmMedium").alias("utm_medium"),
        F.col("_myorg.marketing.utmCampaign").alias("utm_campaign"),
        F.col("_myorg.marketing.utmContent").alias("utm_content"),
    )


FLATTEN_EVENTS_SQL = """
SELECT _id, "timestamp" AS event_ts, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, _acp_year AS acp_year,
  eventType AS event_type, identityMap['ECID'][1].id AS ecid, identityMap['ECID'][1]."primary" AS ecid_primary,
  identityMap['CRMID'][1].id AS crmid, identityMap['Email'][1].id AS email_hash,
  web.webReferrer.URL AS referrer_url, web.webPageDetails."name" AS page_name,
  placeContext.geo.countryCode AS country_code, device."type" AS device_type,
  environment.browserDetails.userAgent AS user_agent, channel.typeAtSource AS channel,
  _myorg.eventName AS event_name, _myorg.marketing.utmSource AS utm_source, _myorg.marketing.utmMedium AS utm_medium,
  _myorg.marketing.utmCampaign AS utm_campaign, _myorg.marketing.utmContent AS utm_content
FROM experience_events
"""


def volume_anomalies(events: DataFrame, as_of=None, weeks: int = 8, factor: float = 5.0) -> DataFrame:
    """Days on which a channel delivered far more or fewer events than is usual for that weekday.

    Usual is the median of the same weekday in the ``weeks`` before.  A day is far from it if it
    differs by more than ``factor`` times the median distance of those days, which is taken as 1
    at least.  Days without an event count as zero; a channel's first ``weeks`` weeks are not judged.
    """
    now = clock.instant(as_of)
    yesterday = F.lit((now - dt.timedelta(microseconds=1)).date())
    counts = (
        events.where(F.col("timestamp") < F.lit(now))
        .groupBy(F.col("channel.typeAtSource").alias("channel"), utc_date(F.col("timestamp")).alias("event_date")).agg(F.count(F.lit(1)).alias("events"))
    )
    days = counts.groupBy("channel").agg(F.explode(F.sequence(F.min("event_date"), yesterday)).alias("event_date"))
    rows = days.unionByName(counts, allowMissingColumns=True).groupBy("channel", "event_date").agg(F.coalesce(F.max("events"), F.lit(0)).alias("events"))
    # No day is missing, so the same weekday lies seven rows further up.
    earlier = F.array(*(F.lag("events", 7 * n).over(Window.partitionBy("channel").orderBy("event_date")) for n in range(1, weeks + 1)))
    median = lambda values: (F.sort_array(values)[(weeks - 1) // 2] + F.sort_array(values)[weeks // 2]) / F.lit(2.0)
    judged = rows.withColumn("earlier", earlier).where(F.col("earlier")[weeks - 1].isNotNull()).withColumn("usual_events", median(F.col("earlier")))
    distances = F.transform("earlier", lambda n: F.abs(n - F.col("usual_events")))
    return judged.withColumn("spread", F.greatest(median(distances), F.lit(1.0))).where(
        F.abs(F.col("events") - F.col("usual_events")) > factor * F.col("spread")
    ).select("event_date", "channel", "events", "usual_events", "spread")


VOLUME_ANOMALIES_SQL = """
WITH c AS (
  SELECT channel.typeAtSource AS channel, CAST(timezone('UTC', "timestamp") AS DATE) AS d, COUNT(*) AS n
  FROM experience_events WHERE "timestamp" < TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL
), f AS (SELECT channel, MIN(d) AS lo FROM c GROUP BY channel),
g AS (SELECT channel, lo, CAST(UNNEST(generate_series(lo, DATE '2024-01-30', INTERVAL 1 DAY)) AS DATE) AS d FROM f),
a AS (SELECT g.channel, lo, g.d, COALESCE(n, 0) AS n FROM g LEFT JOIN c ON c.d = g.d AND c.channel IS NOT DISTINCT FROM g.channel),
u AS (
  SELECT a.d, a.channel, a.n, list(b.n) AS before FROM a JOIN a b
  ON b.channel IS NOT DISTINCT FROM a.channel AND b.d < a.d AND a.d - b.d <= 56 AND (a.d - b.d) % 7 = 0
  WHERE a.d - 56 >= a.lo GROUP BY ALL
), m AS (SELECT *, list_median(before) AS usual FROM u),
s AS (SELECT *, GREATEST(list_median(list_transform(before, lambda x: abs(x - usual))), 1) AS spread FROM m)
SELECT d AS event_date, channel, n AS events, usual AS usual_events, spread FROM s WHERE abs(n - usual) > 5 * spread
"""
