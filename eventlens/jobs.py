"""Runnable jobs: one function per report or table job, taking ``(spark, base_dir)``.

``base_dir`` holds the input tables (``experience_events``, ``profile_snapshot_export``,
``query_log``, ``remote_templates``, ``local_templates``).  Reports run with their
standard parameters (clock 2024-01-31 00:00 UTC) and return a DataFrame without
triggering an action.  Table jobs write under a fresh folder of the session's shared
checkpoint root (``spark.checkpoint.dir``) and return the table they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.plans import activity, audit, churn, erasure, identity, ingest, journeys, navigation, propensity, quality, registrations, templates
from eventlens.sources import job_dir, read_events, read_local_templates, read_profiles, read_query_log
from eventlens.sources import read_remote_templates, read_table, table_path
from eventlens.sources.storage import ensure_checkpoint_dir, read_written, write_files
from eventlens.streaming import reminders, streams

# Clocks of the replay reports.
REGISTRATION_REPLAY_AS_OF = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
DAU_REPLAY_AS_OF = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)


# Registration reports
def registration_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations of the last 7 days with UTM fields and channel, newest first (clock's year only)."""
    return registrations.registration_attribution(read_events(spark, base_dir))


def registration_attribution_cross_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration attribution whose 7-day window keeps December rows in early January."""
    return registrations.registration_attribution(read_events(spark, base_dir), same_year_only=False)


def registration_attribution_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration attribution replayed for 2024-01-03, the window closed at the clock."""
    return registrations.registration_attribution(
        read_events(spark, base_dir), REGISTRATION_REPLAY_AS_OF, same_year_only=False, bounded=True
    )


def registrations_by_channel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations and registrants per day and acquisition channel over 30 days."""
    return registrations.registrations_by_channel_daily(read_events(spark, base_dir))


def first_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visitor's first registration up to the clock, with channel, country and campaign."""
    return registrations.first_registrations(read_events(spark, base_dir))


def campaign_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations, registrants and first/last time per UTM source, medium and campaign over 30 days."""
    return registrations.campaign_registrations(read_events(spark, base_dir))


def registrations_with_profile_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each registration with the customer profile in force at that moment."""
    return registrations.registrations_with_profile_as_of(read_events(spark, base_dir), read_profiles(spark, base_dir))


def registration_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations and registrants by channel, country and device, with all subtotals."""
    return registrations.registration_cube(read_events(spark, base_dir))


# Visitor journeys
def visitor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, cut after 30 idle minutes, with length, entry and exit page and channel."""
    return journeys.visitor_sessions(read_events(spark, base_dir))


def campaign_touch_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-touch, last-touch and equal credit per campaign seen in the 30 days before registering."""
    return journeys.campaign_touch_attribution(read_events(spark, base_dir))


def markov_campaign_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations that would be lost without each campaign."""
    return journeys.markov_campaign_credit(read_events(spark, base_dir))


def frequent_page_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page sequences, of any length, that one in 50 visitors follows."""
    return navigation.frequent_page_paths(read_events(spark, base_dir))


def page_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages by how much of the visitors' movement leads to them."""
    return navigation.page_importance(read_events(spark, base_dir))


def registration_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each weekly registration cohort that is active in the weeks after."""
    return journeys.registration_cohort_retention(read_events(spark, base_dir))


def registration_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors who viewed, started and completed the registration form, per day and channel."""
    return journeys.registration_funnel(read_table(spark, base_dir, "form_interactions"), read_events(spark, base_dir))


# Activity reports
def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct identified visitors and events per day, device type and channel over 30 days."""
    return activity.daily_active_users(read_events(spark, base_dir))


def daily_active_users_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active users replayed for 2024-01-15, later rows ignored."""
    return activity.daily_active_users(read_events(spark, base_dir), DAU_REPLAY_AS_OF, bounded=True)


def daily_active_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active users with sketch-based distinct counts."""
    return activity.daily_active_users_approx(read_events(spark, base_dir))


def event_counts_by_type_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, identified events and distinct visitors per UTC day and event type, whole table."""
    return activity.event_counts_by_type_day(read_events(spark, base_dir))


def rolling_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact daily, weekly and monthly active visitors for the 30 days before the clock."""
    return activity.rolling_active_users(read_events(spark, base_dir))


def rolling_active_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily, weekly and monthly active visitors from per-day sketches."""
    return activity.rolling_active_users_approx(read_events(spark, base_dir))


def visitor_last_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-visitor first/last event, counts, active days and last known page, channel, device."""
    return activity.visitor_last_activity(read_events(spark, base_dir))


def event_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoke check: up to ten events of the clock's year."""
    return activity.event_sample(read_events(spark, base_dir))


# Churn reports
def churn_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors silent for over 60 days within a 90-day lookback, with tier."""
    return churn.churn_segments(read_events(spark, base_dir))


def churn_segments_full_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn segments over a 365-day lookback, reaching every tier."""
    return churn.churn_segments(read_events(spark, base_dir), lookback_days=365)


def churn_segments_all_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn segments over the whole event history."""
    return churn.churn_segments(read_events(spark, base_dir), lookback_days=None)


def churn_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churned visitors and mean days inactive per last channel and tier."""
    return churn.churn_by_channel(read_events(spark, base_dir))


def churned_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer links behind churned visitors, for win-back lists."""
    links = identity.identity_links(read_profiles(spark, base_dir), with_primary=False)
    return churn.churned_customers(read_events(spark, base_dir), links)


def churn_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-visitor activity features before 2023-12-15 and whether the visitor returned within 30 days."""
    return churn.churn_training_set(read_events(spark, base_dir))


def churn_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the return model at one cutoff, save it, and score visitors at a later cutoff."""
    out = job_dir(spark, "churn_propensity")
    return propensity.churn_propensity(read_events(spark, base_dir), f"{out}/model", f"{out}/scores")


def visitor_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of visitors still active n weeks after their first event."""
    return churn.visitor_survival(read_events(spark, base_dir))


# Identity reports
def identity_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the distinct visitor-to-customer link table of the profile snapshot."""
    path = f"{job_dir(spark, 'identity_links')}/links"
    ingest.write_table(identity.identity_links(read_profiles(spark, base_dir)), path)
    return spark.read.parquet(path)


def identity_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent event counts per customer, visitor and email link."""
    return identity.identity_activity(read_profiles(spark, base_dir), read_events(spark, base_dir))


def identity_activity_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identity activity with each link counted once whatever its primary flag."""
    return identity.identity_activity(read_profiles(spark, base_dir), read_events(spark, base_dir), dedupe_links=True)


def customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One merged profile per customer of the snapshot."""
    return identity.customer_profiles(read_profiles(spark, base_dir))


def registered_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent registrations of visitors already linked to a customer."""
    return identity.registered_customers(read_profiles(spark, base_dir), read_events(spark, base_dir))


def customer_activity_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent activity per customer across all its linked visitors."""
    return identity.customer_activity_rollup(read_profiles(spark, base_dir), read_events(spark, base_dir))


def shared_visitor_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitor ids linked to several customers, with those customers."""
    return identity.shared_visitor_conflicts(read_profiles(spark, base_dir))


def _persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stitch persons and write the person table for reuse; returns the written table."""
    ensure_checkpoint_dir(spark)
    path = f"{job_dir(spark, 'identity_stitching')}/persons"
    ingest.write_table(identity.stitch_identities(read_profiles(spark, base_dir), read_events(spark, base_dir)), path)
    return spark.read.parquet(path)


def identity_stitching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons stitched from all identities of profiles and events; writes the person table."""
    return _persons(spark, base_dir)


def inactive_person_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write both tables without persons silent for over 180 days; returns one receipt for each."""
    return erasure.erase_inactive_persons(read_events(spark, base_dir), read_profiles(spark, base_dir), job_dir(spark, "inactive_person_erasure"))


def stitched_person_activity(spark: SparkSession, base_dir: str, persons: DataFrame | None = None) -> DataFrame:
    """Recent events, visitors and customer ids per stitched person.

    Pass the ``persons`` that ``identity_stitching`` returned to spare stitching them again."""
    return identity.stitched_person_activity(_persons(spark, base_dir) if persons is None else persons, read_events(spark, base_dir))


def daily_active_people(spark: SparkSession, base_dir: str, persons: DataFrame | None = None) -> DataFrame:
    """Daily active visitors beside daily active stitched persons over 30 days.

    Pass the ``persons`` that ``identity_stitching`` returned to spare stitching them again."""
    return identity.daily_active_people(_persons(spark, base_dir) if persons is None else persons, read_events(spark, base_dir))


# Data quality
def partition_year_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose year partition is missing or disagrees with their timestamp."""
    return quality.partition_year_check(read_events(spark, base_dir))


def duplicate_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids delivered more than once: copies and distinct versions."""
    return quality.duplicate_event_report(read_events(spark, base_dir))


def future_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events dated after the clock, per day."""
    return quality.future_event_report(read_events(spark, base_dir))


def identity_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, events with a usable visitor id and why the others lack one."""
    return quality.identity_coverage(read_events(spark, base_dir))


def volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose events per channel depart from what is usual for the weekday."""
    return quality.volume_anomalies(read_events(spark, base_dir))


def flatten_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the wide flat event table, partitioned by year."""
    path = f"{job_dir(spark, 'flatten_events')}/flat"
    flat = quality.flatten_events(read_events(spark, base_dir))
    ingest.write_table(flat, path, partition_by=["acp_year"])
    return spark.read.parquet(path).select(*flat.columns)


# Table jobs
def event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the event files into a year-partitioned table, quarantining rows without id or time."""
    out = job_dir(spark, "event_ingest")
    return ingest.event_ingest(
        spark, table_path(base_dir, "experience_events"), f"{out}/events", f"{out}/quarantine"
    )


def profile_snapshot_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the profile table with the snapshot, setting aside rows without identity."""
    out = job_dir(spark, "profile_snapshot_ingest")
    return ingest.profile_snapshot_ingest(
        spark, table_path(base_dir, "profile_snapshot_export"), f"{out}/profiles", f"{out}/quarantine"
    )


def query_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the exported history into the log table, then merge it again as a rerun."""
    path = f"{job_dir(spark, 'query_log_ingest')}/query_log"
    export = read_query_log(spark, base_dir)
    ingest.query_log_ingest(spark, export, path)
    return ingest.query_log_ingest(spark, export, path)


def visitor_last_activity_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the activity table day by day, then run the first and the last day again (which changes nothing)."""
    root = job_dir(spark, "visitor_last_activity_merge")
    days = ingest.daily_batches(read_events(spark, base_dir), None, job_dir(spark, "events-by-day"))
    ingest.merge_activity_batches([*days, *days[:1], *days[-1:]], root)
    return ingest.read_activity_table(spark, root)


# Query history
def query_log_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write/DDL and unpruned-scan findings per logged query."""
    return audit.query_log_audit(read_query_log(spark, base_dir))


def query_audit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily finding counts per sandbox and rule."""
    return audit.query_audit_summary(read_query_log(spark, base_dir))


def unpruned_scan_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpruned event-table scans per sandbox and submitter."""
    return audit.unpruned_scan_report(read_query_log(spark, base_dir))


def scan_cost_by_partition_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run-time percentiles of event scans with and without a year filter."""
    return audit.scan_cost_by_partition_filter(read_query_log(spark, base_dir))


def query_time_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a run-time summary per sandbox and day, and answer the last 7, 30 and 90 days from these."""
    path = f"{job_dir(spark, 'query_time_sketches')}/summaries"
    ingest.write_table(audit.run_time_summaries(read_query_log(spark, base_dir)), path)
    return audit.run_time_percentiles(spark.read.parquet(path))


def template_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs, failures and median run time of templates before and after their last update."""
    return audit.template_change_impact(read_query_log(spark, base_dir), read_remote_templates(spark, base_dir))


def template_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs, failures, last run and submitters per service template."""
    return audit.template_usage(read_remote_templates(spark, base_dir), read_query_log(spark, base_dir))


def query_table_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables read and written by each logged query and repository template."""
    return audit.query_table_references(read_query_log(spark, base_dir), read_local_templates(spark, base_dir))


def template_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad-hoc queries run again with only the values changed, and the templates that cover them."""
    return audit.template_candidates(read_query_log(spark, base_dir), read_remote_templates(spark, base_dir))


# Template catalogs
def template_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which templates exist in both catalogs, only locally or only remotely."""
    return templates.template_diff(read_local_templates(spark, base_dir), read_remote_templates(spark, base_dir))


def template_push(spark: SparkSession, base_dir: str) -> DataFrame:
    """Push repository templates into the service catalog; writes the catalog and a registry."""
    out = job_dir(spark, "template_push")
    local, remote = read_local_templates(spark, base_dir), read_remote_templates(spark, base_dir)
    pushed = templates.template_push(local, remote)
    ingest.write_table(pushed, f"{out}/catalog")
    catalog = spark.read.parquet(f"{out}/catalog")
    ingest.write_table(templates.push_registry(local, catalog), f"{out}/registry")
    return catalog


def template_pull(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pull service templates: writes a file per pulled template under ``files``, at its path in
    the repositories, and the new repository catalog and registry as tables."""
    out = job_dir(spark, "template_pull")
    local, remote = read_local_templates(spark, base_dir), read_remote_templates(spark, base_dir)
    ingest.write_table(templates.template_pull(remote, local), f"{out}/catalog")
    catalog = spark.read.parquet(f"{out}/catalog")
    write_files(catalog.where("action is not null"), f"{out}/files")
    ingest.write_table(templates.pull_registry(remote), f"{out}/registry")
    return catalog


def template_content_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local and service template pairs of one key whose text differs."""
    return templates.template_content_diff(read_local_templates(spark, base_dir), read_remote_templates(spark, base_dir))


def duplicate_template_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Template names colliding within a sandbox after case and space folding."""
    return templates.duplicate_template_names(
        read_local_templates(spark, base_dir), read_remote_templates(spark, base_dir)
    )


def template_lint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write/DDL and unpruned-scan findings per repository template."""
    return templates.template_lint(read_local_templates(spark, base_dir))


def template_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required header fields missing per repository template."""
    return templates.template_header_check(read_local_templates(spark, base_dir))


def sandbox_template_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Development against production, for the first organisation that has both sandboxes."""
    remote = read_remote_templates(spark, base_dir)
    names = {r.sandbox for r in remote.select("sandbox").distinct().collect()}
    both = sorted(n.removesuffix("-dev") for n in names if n.endswith("-dev") and n.removesuffix("-dev") + "-prod" in names)
    if not both:
        raise ValueError("no organisation has both a -dev and a -prod sandbox")
    return templates.sandbox_template_diff(remote, f"{both[0]}-dev", f"{both[0]}-prod")


def sandbox_promotion_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of each template between its development, stage and production copies."""
    return templates.sandbox_promotion_diff(read_remote_templates(spark, base_dir))


# Streaming jobs, run over the files available now
def _event_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return streams.read_table_stream(spark, base_dir, "experience_events")


def event_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream arriving event files into the year-partitioned table, once per distinct row."""
    out = job_dir(spark, "event_ingest_stream")
    for q in streams.event_ingest_stream(
        spark, _event_stream(spark, base_dir), f"{out}/events", f"{out}/quarantine", f"{out}/checkpoint"
    ):
        streams.run_to_completion(q)
    return read_written(spark, f"{out}/events", schemas.EXPERIENCE_EVENTS).select(*ingest.EVENT_COLUMNS)


def daily_active_users_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep daily active users per day, device and channel up to date from a stream."""
    out = job_dir(spark, "daily_active_users_stream")
    streams.run_to_completion(
        streams.daily_active_users_stream(spark, _event_stream(spark, base_dir), f"{out}/table", f"{out}/checkpoint")
    )
    return streams.read_daily_active_users(spark, f"{out}/table")


def registration_attribution_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every arriving registration with its acquisition channel."""
    out = job_dir(spark, "registration_attribution_stream")
    q = streams.registration_attribution_stream(
        spark, _event_stream(spark, base_dir), f"{out}/table", f"{out}/checkpoint"
    )
    streams.run_to_completion(q)
    return spark.read.parquet(f"{out}/table")


def visitor_last_seen_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain per-visitor last activity from a stream."""
    out = job_dir(spark, "visitor_last_seen_stream")
    streams.run_to_completion(
        streams.visitor_last_seen_stream(spark, _event_stream(spark, base_dir), f"{out}/table", f"{out}/checkpoint")
    )
    return streams.read_visitor_last_seen(spark, f"{out}/table")


def abandoned_registrations_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find registrations that were started and not completed within 30 minutes, from two streams."""
    out = job_dir(spark, "abandoned_registrations_stream")
    forms = streams.read_table_stream(spark, base_dir, "form_interactions")
    streams.run_to_completion(
        reminders.abandoned_registrations_stream(forms, _event_stream(spark, base_dir), f"{out}/table", f"{out}/checkpoint")
    )
    return reminders.read_abandoned_registrations(spark, f"{out}/table")


def query_log_audit_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append audit findings of arriving query-log rows, once per query and rule."""
    out = job_dir(spark, "query_log_audit_stream")
    log = streams.read_table_stream(spark, base_dir, "query_log")
    streams.run_to_completion(streams.query_log_audit_stream(spark, log, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")
