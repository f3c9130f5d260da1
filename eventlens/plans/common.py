"""Projections shared by several event reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.clock import utc_date
from eventlens.functions.identity import ecid, filter_identified
from eventlens.operators.relational import filter_event_kind
from eventlens.functions.rules import acquisition_channel

REGISTRATION_EVENT_TYPE = "web.formFilledOut"
REGISTRATION_EVENT_NAME = "user_registration"


def with_ecid(events: DataFrame) -> DataFrame:
    return events.withColumn("ecid", ecid())


def registrations(events: DataFrame) -> DataFrame:
    """Identified registration events: a filled-out form named ``user_registration`` (exact)."""
    kind = filter_event_kind(events, REGISTRATION_EVENT_TYPE, REGISTRATION_EVENT_NAME)
    return filter_identified(kind.withColumn("ecid", ecid()))


def registration_columns(with_place: bool = True):
    """Flattened registration fields and the acquisition channel."""
    cols = [
        F.col("ecid"),
        F.col("timestamp").alias("registration_ts"),
        utc_date(F.col("timestamp")).alias("registration_date"),
        F.col("web.webReferrer.URL").alias("referrer_url"),
    ]
    if with_place:
        cols += [
            F.col("placeContext.geo.countryCode").alias("country_code"),
            F.col("device.type").alias("device_type"),
            F.col("environment.browserDetails.userAgent").alias("user_agent"),
        ]
    cols += [
        F.col("_myorg.marketing.utmSource").alias("utm_source"),
        F.col("_myorg.marketing.utmMedium").alias("utm_medium"),
        F.col("_myorg.marketing.utmCampaign").alias("utm_campaign"),
        F.col("_myorg.marketing.utmContent").alias("utm_content"),
        acquisition_channel(F.col("_myorg.marketing.utmMedium"), F.col("web.webReferrer.URL")).alias(
            "acquisition_channel"
        ),
    ]
    return cols
