"""Ingestion: declared schema, quarantine reasons, exact-repeat removal and snapshot set-aside."""

from __future__ import annotations

from eventlens import schemas
from eventlens.plans import ingest
from eventlens.sources import job_dir
from tests.builders import event, events_df, ids, profile, profiles_df


def test_event_ingest_quarantines_and_keeps_distinct_rows(spark):
    out = job_dir(spark, "test-ingest")
    rows = [
        event("a"), event("a"),
        event("a", "2024-01-30 12:00:03"),
        event("", "2024-01-30 12:00:00"),
        event(None, "2024-01-30 12:00:00"),
        event("t", None),
        event("m", identity={"ECID": ids("x"), "CRMID": ids("c")}),
        event("m", identity={"ECID": ids("x", "y"), "CRMID": ids("c")}),
    ]
    events_df(spark, rows).write.parquet(f"{out}/raw")
    table = ingest.event_ingest(spark, f"{out}/raw", f"{out}/events", f"{out}/quarantine")
    kept = sorted((r._id, str(r.timestamp)) for r in table.collect())
    assert kept == [("a", "2024-01-30 12:00:00"), ("a", "2024-01-30 12:00:03"),
                    ("m", "2024-01-30 12:00:00"), ("m", "2024-01-30 12:00:00")]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["missing_id", "missing_id", "missing_timestamp"]
    assert spark.read.parquet(f"{out}/events").schema["_acp_year"].dataType.simpleString() == "int"
    again = ingest.event_ingest(spark, f"{out}/raw", f"{out}/events", f"{out}/quarantine")
    assert again.count() == 4


def test_event_ingest_reads_declared_schema_only(spark):
    out = job_dir(spark, "test-ingest-extra")
    from pyspark.sql import functions as F

    df = events_df(spark, [event("a")]).withColumn("extra", F.lit("ignored"))
    df.drop("device").write.parquet(f"{out}/raw")
    table = ingest.event_ingest(spark, f"{out}/raw", f"{out}/events", f"{out}/quarantine")
    assert table.columns == [f.name for f in schemas.EXPERIENCE_EVENTS.fields]
    assert table.first().device is None


def test_profile_ingest_sets_aside_rows_without_identity(spark):
    out = job_dir(spark, "test-profiles")
    rows = [
        profile({"ECID": ids("v")}), profile({"ECID": ids("v")}),
        profile(None), profile({}), profile({"ECID": [], "Email": [(None, True)]}),
        profile({"Other": ids("z")}),
    ]
    profiles_df(spark, rows).write.parquet(f"{out}/raw")
    kept = ingest.profile_snapshot_ingest(spark, f"{out}/raw", f"{out}/profiles", f"{out}/quarantine")
    assert kept.count() == 3
    assert spark.read.parquet(f"{out}/quarantine").count() == 3
