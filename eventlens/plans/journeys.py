"""Visitor journeys: visits, campaign credit, cohort retention and the registration funnel.

One automated visitor can own a large share of all events.  So no step here gathers a
visitor's raw events in one place: rows are summed up per visitor and time slot first, and
only these sums, whose number is bounded by the calendar, are put in order per visitor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.clock import utc_date
from eventlens.functions.identity import ecid
from eventlens.functions.rules import acquisition_channel
from eventlens.plans.common import REGISTRATION_EVENT_NAME, REGISTRATION_EVENT_TYPE, registrations


def _identified(events: DataFrame, *cols) -> DataFrame:
    """Visitor id, time and ``cols`` of the events that have both a visitor and a time."""
    return events.select(ecid().alias("ecid"), "timestamp", *cols).where("ecid is not null and timestamp is not null")


def visitor_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit; a visit ends when the next event is more than ``gap_minutes`` later.

    Events in one slot as long as the gap always share a visit, so visits are put together
    from slots.  A resend moved into a later slot of the same visit still counts once: each
    slot knows, per event id, the slot that held the id before.
    """
    gap = gap_minutes * 60_000_000
    page = F.col("web.webPageDetails.name")
    rows = _identified(
        events, "_id", F.floor(F.unix_micros("timestamp") / F.lit(gap)).alias("slot"), page.alias("page"),
        acquisition_channel(F.col("_myorg.marketing.utmMedium"), F.col("web.webReferrer.URL")).alias("channel"),
    )
    seen = F.when(F.col("page").isNotNull(), F.struct("timestamp", "page"))
    by_id = rows.groupBy("ecid", "_id", "slot").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.min(seen).alias("entry"), F.max(seen).alias("exit"), F.min(F.struct("timestamp", "channel")).alias("channel"),
    )
    parts = {
        "first": F.min("first"), "last": F.max("last"),
        "entry": F.min("entry"), "exit": F.max("exit"), "channel": F.min("channel"),
    }
    slots = (
        by_id.withColumn("earlier", F.lag("slot").over(Window.partitionBy("ecid", "_id").orderBy("slot")))
        .groupBy("ecid", "slot", "earlier").agg(F.count("_id").alias("ids"), *(c.alias(n) for n, c in parts.items()))
    )
    in_order = Window.partitionBy("ecid").orderBy("first", "slot", "earlier")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = before.isNull() | (F.unix_micros("first") - F.unix_micros(before) > gap)
    visits = slots.withColumn("opens", F.when(starts, F.col("slot"))).withColumn("visit", F.max("opens").over(in_order))
    fresh = F.col("earlier").isNull() | (F.col("earlier") < F.col("visit"))
    # Two visits can begin in neighbouring slots but never in one, so the slot names the visit.
    return visits.groupBy("ecid", "visit").agg(
        F.sum(F.when(fresh, F.col("ids")).otherwise(0)).alias("events"), *(c.alias(n) for n, c in parts.items())
    ).select(
        "ecid", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "events",
        F.col("entry.page").alias("entry_page"), F.col("exit.page").alias("exit_page"),
        F.col("channel.channel").alias("acquisition_channel"),
    )


def campaign_touch_attribution(events: DataFrame, days: int = 30) -> DataFrame:
    """Credit for each campaign seen in the ``days`` before a visitor's first registration.

    ``first_touch`` and ``last_touch`` count the visitors a campaign touched first or last;
    ``linear_credit`` gives every campaign of a visitor an equal share.  Touches meet the
    registration by visitor and day, so a busy visitor's events stay spread over many tasks.
    """
    start = F.col("registered") - F.make_dt_interval(F.lit(days))
    registered = registrations(events).where("timestamp is not null").groupBy("ecid").agg(F.min("timestamp").alias("registered"))
    windows = registered.withColumn("start", start).withColumn(
        "day", F.explode(F.sequence(utc_date(F.col("start")), utc_date(F.col("registered"))))
    )
    touches = _identified(events, F.col("_myorg.marketing.utmCampaign").alias("utm_campaign")).where("utm_campaign is not null")
    per_campaign = (
        touches.withColumn("day", utc_date(F.col("timestamp"))).join(windows, ["ecid", "day"])
        .where(F.col("timestamp").between(F.col("start"), F.col("registered")))
        .groupBy("ecid", "utm_campaign").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    visitor = Window.partitionBy("ecid")
    ranked = per_campaign.select(
        "utm_campaign",
        F.row_number().over(visitor.orderBy("first", "utm_campaign")).alias("from_start"),
        F.row_number().over(visitor.orderBy(F.desc("last"), "utm_campaign")).alias("from_end"),
        F.count(F.lit(1)).over(visitor).alias("campaigns"),
    )
    return ranked.groupBy("utm_campaign").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("from_start") == 1).alias("first_touch"),
        F.count_if(F.col("from_end") == 1).alias("last_touch"),
        F.sum(1 / F.col("campaigns")).alias("linear_credit"),
    )


def registration_cohort_retention(events: DataFrame) -> DataFrame:
    """Share of each week's newly registered visitors that is active again in later weeks.

    Weeks are UTC and named by their Monday.  A visitor's first registration sets its cohort.
    """
    registers = (F.col("eventType") == REGISTRATION_EVENT_TYPE) & (F.col("event_name") == REGISTRATION_EVENT_NAME)
    weeks = (
        _identified(events, "eventType", F.col("_myorg.eventName").alias("event_name"))
        .withColumn("week", F.trunc(utc_date(F.col("timestamp")), "week"))
        .groupBy("ecid", "week").agg(F.max(F.coalesce(registers, F.lit(False))).alias("registers"))
    )
    cohort = F.min(F.when(F.col("registers"), F.col("week"))).over(Window.partitionBy("ecid"))
    active = (
        weeks.withColumn("cohort_week", cohort).where("week >= cohort_week")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
        .agg(F.count(F.lit(1)).alias("active_visitors"))
    )
    # Everyone is active in the week of registering.
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("active_visitors"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_after", "cohort_size", "active_visitors",
        (F.col("active_visitors") / F.col("cohort_size")).alias("retention"),
    )


def registration_funnel(interactions: DataFrame, events: DataFrame) -> DataFrame:
    """Visitors per day and channel who viewed the registration form, started it and registered.

    The steps must follow each other on one UTC day; the day's first view sets the channel.
    """
    visitor_day = ["ecid", "day"]
    form = interactions.where((F.col("form_name") == REGISTRATION_EVENT_NAME) & F.col("ecid").isNotNull()).where(
        "occurred_at is not null"
    ).withColumn("day", utc_date(F.col("occurred_at")))
    channel = acquisition_channel(F.col("utm_medium"), F.col("referrer_url"))
    views = form.where("action = 'view'").groupBy(*visitor_day).agg(
        F.min(F.struct("occurred_at", channel.alias("channel"))).alias("view")
    )
    starts = (
        form.where("action = 'start'").select(*visitor_day, "occurred_at").join(views, visitor_day)
        .where("occurred_at >= view.occurred_at").groupBy(*visitor_day).agg(F.min("occurred_at").alias("started_at"))
    )
    done = registrations(events).where("timestamp is not null").groupBy(
        "ecid", utc_date(F.col("timestamp")).alias("day")
    ).agg(F.max("timestamp").alias("completed_at"))
    steps = views.join(starts, visitor_day, "left").join(done, visitor_day, "left")
    return steps.groupBy(F.col("day").alias("event_date"), F.col("view.channel").alias("acquisition_channel")).agg(
        F.count(F.lit(1)).alias("viewed"), F.count("started_at").alias("started"),
        F.count_if(F.col("completed_at") >= F.col("started_at")).alias("completed"),
    )


def _lost_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per campaign, the number of journeys that register only by way of it.

    ``batches`` hold the steps' counts: from a campaign (NULL: the start) to another, or to the
    end (NULL), ``registered`` or not.
    """
    steps = pd.concat(batches)
    names = pd.Index(steps["step_to"].dropna().unique())
    if not len(names):
        return
    # The start comes after the campaigns.
    origin = np.where(steps["step_from"].isna(), len(names), names.get_indexer(steps["step_from"]))
    inner = steps["step_to"].notna().to_numpy()
    counts, done = np.zeros((len(names) + 1,) * 2), np.zeros(len(names) + 1)
    np.add.at(counts, (origin[inner], names.get_indexer(steps["step_to"][inner])), steps["n"][inner])
    np.add.at(done, origin[~inner], (steps["n"] * steps["registered"])[~inner])
    total = np.bincount(origin, steps["n"], len(names) + 1)
    # Expected visits to each place from each other one, until the journey ends.
    visits = np.linalg.inv(np.eye(len(total)) - counts / total[:, None])
    reached = visits[-1, :-1] / np.diag(visits)[:-1]
    # Every journey makes one step from the start.
    yield pd.DataFrame({"utm_campaign": names, "lost_registrations": total[-1] * reached * (visits @ (done / total))[:-1]})


def markov_campaign_credit(events: DataFrame) -> DataFrame:
    """Registrations that would be lost without each campaign, by a Markov chain of campaigns.

    A journey is the order in which campaigns reach a visitor until its first registration, or
    without one.  The next step is taken to depend on the last campaign only.  A campaign's
    credit is the drop in registrations if every journey that reaches it were lost there.
    Steps are counted within a visitor's days, and between them from each day's first and last
    one.  The chain is solved in one task, whose memory grows with the square of the campaigns.
    """
    rows = _identified(events, F.col("_myorg.marketing.utmCampaign").alias("utm_campaign"))
    registered = registrations(events).where("timestamp is not null").groupBy("ecid").agg(F.min("timestamp").alias("registered_at"))
    touches = (
        rows.where("utm_campaign is not null").distinct().join(registered, "ecid", "left")
        .where("registered_at is null or timestamp <= registered_at").withColumn("day", utc_date(F.col("timestamp")))
    )
    in_day = Window.partitionBy("ecid", "day").orderBy("timestamp", "utm_campaign")
    within = touches.select(F.lag("utm_campaign").over(in_day).alias("step_from"), F.col("utm_campaign").alias("step_to")).where("step_from is not null")
    touch = F.struct("timestamp", "utm_campaign")
    days = touches.groupBy("ecid", "day").agg(
        F.min(touch).alias("first"), F.max(touch).alias("last"), F.count("registered_at").cast("boolean").alias("registered")
    )
    by_day = Window.partitionBy("ecid").orderBy("day")
    days = days.select("*", F.lag("last").over(by_day).alias("before"), F.lead("day").over(by_day).isNull().alias("ends"))
    between = days.select(F.col("before.utm_campaign").alias("step_from"), F.col("first.utm_campaign").alias("step_to"))
    ends = days.where("ends").select(F.col("last.utm_campaign").alias("step_from"), F.lit(None).cast("string").alias("step_to"), "registered")
    steps = within.unionByName(between).withColumn("registered", F.lit(False)).unionByName(ends).groupBy("step_from", "step_to", "registered").agg(F.count(F.lit(1)).alias("n"))
    lost = steps.coalesce(1).mapInPandas(_lost_shares, "utm_campaign string, lost_registrations double")
    visitors = touches.select("utm_campaign", "ecid").distinct().groupBy("utm_campaign").agg(F.count(F.lit(1)).alias("journeys"))
    return visitors.join(lost, "utm_campaign")
