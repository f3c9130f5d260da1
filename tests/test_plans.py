"""Physical plans: filters reach the Parquet scan, nested columns are pruned, the year
partition is filtered, and no Python evaluation sits in a report's plan."""

from __future__ import annotations

from eventlens.plans import activity, churn, identity, registrations
from eventlens.sources import read_events, read_profiles


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_registration_scan_pushes_filters_and_prunes(spark, sf001):
    plan = plan_text(registrations.registration_attribution(read_events(spark, sf001)))
    assert "PushedFilters" in plan and "EqualTo(_acp_year,2024)" in plan
    assert "EqualTo(_myorg.eventName,user_registration)" in plan
    assert "GreaterThanOrEqual(timestamp" in plan and "EqualTo(eventType,web.formFilledOut)" in plan
    assert "identityMap:map<string,array<struct<id:string>>>" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_daily_active_users_reads_only_needed_leaves(spark, sf001):
    plan = plan_text(activity.daily_active_users(read_events(spark, sf001)))
    assert "GreaterThanOrEqual(_acp_year,2024)" in plan
    assert "userAgent" not in plan and "utmSource" not in plan and "webReferrer" not in plan
    assert "HashAggregate" in plan


def test_identity_activity_aggregates_before_join(spark, sf001):
    df = identity.identity_activity(read_profiles(spark, sf001), read_events(spark, sf001))
    plan = plan_text(df)
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    join_line = next(i for i, line in enumerate(lines) if "Join" in line)
    # Below the join, the event side is aggregated per visitor before it is joined.
    assert any("HashAggregate" in line for line in lines[join_line + 1:])
    assert "partial_count" in plan


def test_churn_prunes_years_before_lookback(spark, sf001):
    plan = plan_text(churn.churn_segments(read_events(spark, sf001)))
    assert "GreaterThanOrEqual(_acp_year,2023)" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_ingested_table_prunes_year_partitions(spark, sf001):
    from eventlens.plans import ingest
    from eventlens.sources import job_dir, table_path

    out = job_dir(spark, "test-partitioned")
    ingest.event_ingest(spark, table_path(sf001, "experience_events"), f"{out}/experience_events", f"{out}/q")
    events = read_events(spark, out)
    plan = plan_text(registrations.registration_attribution(events))
    assert "PartitionFilters: [isnotnull(_acp_year" in plan and "= 2024)]" in plan
    assert activity.daily_active_users(events).count() == activity.daily_active_users(read_events(spark, sf001)).count()


REPORTS = [
    "registration_attribution", "registration_attribution_cross_year", "registration_attribution_replay",
    "registrations_by_channel_daily", "first_registrations", "campaign_registrations", "daily_active_users",
    "daily_active_users_replay", "daily_active_users_approx", "event_counts_by_type_day", "rolling_active_users",
    "rolling_active_users_approx", "visitor_last_activity", "event_sample", "churn_segments",
    "churn_segments_full_tiers", "churn_segments_all_history", "churn_by_channel", "churned_customers",
    "churn_training_set", "identity_activity", "identity_activity_dedupe", "registered_customers",
    "customer_activity_rollup", "shared_visitor_conflicts", "partition_year_check", "duplicate_event_report",
    "future_event_report", "identity_coverage", "query_log_audit", "query_audit_summary", "unpruned_scan_report",
    "scan_cost_by_partition_filter", "template_usage", "query_table_references", "template_diff",
    "template_content_diff", "duplicate_template_names", "template_lint", "template_header_check",
    "sandbox_template_diff",
]


def test_reports_have_no_cross_joins_or_python(spark, sf0001):
    from eventlens import jobs

    for name in REPORTS:
        plan = plan_text(getattr(jobs, name)(spark, sf0001))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)
