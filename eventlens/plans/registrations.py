"""Registration reports: attribution rows, daily channel counts, first registrations,
campaign performance, subtotals by dimension and the profile in force at registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import clock
from eventlens.functions.clock import utc_date
from eventlens.functions.identity import crmid, ecid
from eventlens.functions.rules import acquisition_channel
from eventlens.plans.common import registration_columns, registrations


def registration_attribution(
    events: DataFrame,
    as_of=None,
    days: int = 7,
    *,
    same_year_only: bool = True,
    bounded: bool = False,
) -> DataFrame:
    """Registration events of the last ``days`` days with UTM fields and a channel, newest first.

    ``same_year_only`` keeps only the partition of the clock's year, as the standing
    report does (early in January it loses December's rows); ``False`` uses the year
    range of the window instead.  ``bounded`` closes the window at ``as_of`` for replays.
    """
    window = clock.trailing_window(
        events, as_of, days, bounded=bounded, year_partition="same" if same_year_only else "range"
    )
    return registrations(window).select(*registration_columns()).orderBy(F.desc("registration_ts"))


def registrations_by_channel_daily(events: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Registrations and distinct registrants per day and acquisition channel."""
    regs = registrations(clock.trailing_window(events, as_of, days)).select(
        utc_date(F.col("timestamp")).alias("registration_date"),
        acquisition_channel(F.col("_myorg.marketing.utmMedium"), F.col("web.webReferrer.URL")).alias(
            "acquisition_channel"
        ),
        "ecid",
    )
    per_visitor = regs.groupBy("registration_date", "acquisition_channel", "ecid").agg(F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy("registration_date", "acquisition_channel").agg(
        F.sum("n").alias("registrations"), F.count(F.lit(1)).alias("registrants")
    )


def first_registrations(events: DataFrame, as_of=None) -> DataFrame:
    """Each visitor's first registration up to the clock, with its channel, country and campaign."""
    now = clock.instant(as_of)
    regs = registrations(events.where(F.col("timestamp") <= F.lit(now)))
    first = F.struct(
        F.col("timestamp").alias("ts"),
        F.col("_id").alias("id"),
        acquisition_channel(F.col("_myorg.marketing.utmMedium"), F.col("web.webReferrer.URL")).alias("channel"),
        F.col("placeContext.geo.countryCode").alias("country"),
        F.col("_myorg.marketing.utmCampaign").alias("campaign"),
    )
    agg = regs.groupBy("ecid").agg(F.min(first).alias("f"), F.count(F.lit(1)).alias("registrations"))
    return agg.select(
        "ecid",
        F.col("f.ts").alias("first_registration_ts"),
        utc_date(F.col("f.ts")).alias("first_registration_date"),
        F.col("f.channel").alias("acquisition_channel"),
        F.col("f.country").alias("country_code"),
        F.col("f.campaign").alias("utm_campaign"),
        "registrations",
    )


def campaign_registrations(events: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Registrations, registrants and first/last time per UTM source, medium and campaign."""
    regs = registrations(clock.trailing_window(events, as_of, days)).select(
        F.col("_myorg.marketing.utmSource").alias("utm_source"),
        F.col("_myorg.marketing.utmMedium").alias("utm_medium"),
        F.col("_myorg.marketing.utmCampaign").alias("utm_campaign"),
        "ecid",
        "timestamp",
    )
    keys = ["utm_source", "utm_medium", "utm_campaign"]
    per_visitor = regs.groupBy(*keys, "ecid").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    return per_visitor.groupBy(*keys).agg(
        F.sum("n").alias("registrations"),
        F.count(F.lit(1)).alias("registrants"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )


CAMPAIGN_REGISTRATIONS_SQL = """
WITH r AS (
  SELECT identityMap['ECID'][1].id AS ecid, "timestamp" AS ts, _myorg.marketing.utmSource AS utm_source,
         _myorg.marketing.utmMedium AS utm_medium, _myorg.marketing.utmCampaign AS utm_campaign
  FROM experience_events
  WHERE _acp_year >= 2024 AND "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND eventType = 'web.formFilledOut' AND _myorg.eventName = 'user_registration'
)
SELECT utm_source, utm_medium, utm_campaign, COUNT(*) AS registrations, COUNT(DISTINCT ecid) AS registrants,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM r WHERE ecid IS NOT NULL GROUP BY ALL
"""


def registrations_with_profile_as_of(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each registration with the version of the visitor's profile that was in force at that moment.

    A version is in force from its modification until the next one; of several modified at the
    same time the one with the greatest customer id counts, then country.  Registrations before
    the first version stay, without a profile.  Both tables are put in one order per visitor and
    month, and a month is given the last version of the months before it.  So no version meets
    every registration of its visitor, and a busy visitor is spread over as many tasks as months.
    """
    regs = registrations(events).where("timestamp is not null").select(
        "ecid", F.col("timestamp").alias("at"), F.col("_id").alias("event_id")
    ).distinct()
    version = F.struct(F.col("at").alias("profile_ts"), "crmid", "country_code")
    versions = (
        profiles.select(ecid().alias("ecid"), F.col("_repo.modifyDate").alias("at"), crmid().alias("crmid"), F.col("homeAddress.countryCode").alias("country_code"))
        .where("ecid is not null and at is not null").groupBy("ecid", "at").agg(F.max(version).alias("version"))
    )
    rows = versions.unionByName(regs, allowMissingColumns=True).withColumn("month", F.trunc(utc_date(F.col("at")), "month"))
    # A version comes before a registration at the same moment, as NULL ids sort first.
    until_now = Window.partitionBy("ecid", "month").orderBy("at", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    months_before = Window.partitionBy("ecid").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy("ecid", "month").agg(F.max("version").alias("version")).select("ecid", "month", F.max("version").over(months_before).alias("earlier"))
    found = rows.withColumn("version", F.max("version").over(until_now)).where("event_id is not null").join(months, ["ecid", "month"])
    return found.withColumn("version", F.coalesce("version", "earlier")).select(
        "event_id", "ecid", F.col("at").alias("registration_ts"), "version.profile_ts", "version.crmid", "version.country_code"
    )


def registration_cube(events: DataFrame) -> DataFrame:
    """Registrations and distinct registrants by channel, country and device, with all subtotals.

    ``split_by`` names the columns a row is split by.  A visitor counts once in every subtotal,
    so subtotals of registrants can be less than the sum of their parts.  Ids are made distinct
    per group first, so both shuffles carry sums.
    """
    dimensions = ["acquisition_channel", "country_code", "device_type"]
    ids = F.array(*(F.struct(F.lit(c == "_id").alias("is_event"), F.col(c).alias("id")) for c in ("_id", "ecid")))
    regs = registrations(events).select("_id", *registration_columns()).select(*dimensions, F.explode(ids).alias("counted"))
    subsets = [[d for i, d in enumerate(dimensions) if n >> i & 1] for n in range(8)]
    split_by = F.array_join(F.array_compact(F.array(*(F.when(F.grouping(d) == 0, d) for d in dimensions))), ",")
    distinct = regs.groupingSets([[*s, "counted"] for s in subsets], *dimensions, "counted").agg(split_by.alias("split_by"))
    return distinct.groupBy("split_by", *dimensions).agg(
        F.count_if(F.col("counted.is_event")).alias("registrations"), F.count_if(~F.col("counted.is_event")).alias("registrants")
    )


REGISTRATIONS_WITH_PROFILE_AS_OF_SQL = """
WITH r AS (
  SELECT DISTINCT _id AS event_id, identityMap['ECID'][1].id AS ecid, "timestamp" AS registration_ts FROM experience_events
  WHERE eventType = 'web.formFilledOut' AND _myorg.eventName = 'user_registration'
), v AS (
  SELECT identityMap['ECID'][1].id AS ecid, _repo.modifyDate AS profile_ts, identityMap['CRMID'][1].id AS crmid,
         homeAddress.countryCode AS country_code
  FROM profile_snapshot_export
), p AS (
  SELECT event_id, r.ecid, registration_ts, profile_ts, crmid, country_code,
         ROW_NUMBER() OVER (PARTITION BY event_id, r.ecid, registration_ts
                            ORDER BY profile_ts DESC NULLS LAST, crmid DESC NULLS LAST, country_code DESC NULLS LAST) AS n
  FROM r LEFT JOIN v ON r.ecid = v.ecid AND profile_ts <= registration_ts
  WHERE r.ecid IS NOT NULL AND registration_ts IS NOT NULL
)
SELECT event_id, ecid, registration_ts, profile_ts, crmid, country_code FROM p WHERE n = 1
"""

REGISTRATION_CUBE_SQL = """
WITH r AS (
  SELECT _id, identityMap['ECID'][1].id AS ecid, placeContext.geo.countryCode AS country_code, device."type" AS device_type,
         CASE WHEN _myorg.marketing.utmMedium = 'cpc' THEN 'Paid Search' WHEN _myorg.marketing.utmMedium = 'email' THEN 'Email'
              WHEN _myorg.marketing.utmMedium = 'social' THEN 'Paid Social' WHEN contains(web.webReferrer.URL, 'google') THEN 'Organic Search'
              WHEN web.webReferrer.URL IS NULL THEN 'Direct' ELSE 'Other' END AS acquisition_channel
  FROM experience_events WHERE eventType = 'web.formFilledOut' AND _myorg.eventName = 'user_registration'
)
SELECT concat_ws(',', CASE WHEN GROUPING(acquisition_channel) = 0 THEN 'acquisition_channel' END,
                 CASE WHEN GROUPING(country_code) = 0 THEN 'country_code' END,
                 CASE WHEN GROUPING(device_type) = 0 THEN 'device_type' END) AS split_by,
       acquisition_channel, country_code, device_type, COUNT(DISTINCT _id) AS registrations, COUNT(DISTINCT ecid) AS registrants
FROM r WHERE ecid IS NOT NULL GROUP BY CUBE (acquisition_channel, country_code, device_type)
HAVING COUNT(*) > 0
"""
