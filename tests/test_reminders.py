"""The table of abandoned registrations while rows arrive, late ones too."""

import datetime as dt

from eventlens import schemas
from eventlens.sources import job_dir
from eventlens.streaming import reminders, streams

START = dt.datetime(2024, 1, 5, 10, 20, tzinfo=dt.timezone.utc)


def _at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_starts_are_reported_when_due_and_taken_back(spark):
    """Made-up visitors; the stream stops and starts again after each arrival."""
    base = job_dir(spark, "test-reminders")
    out = job_dir(spark, "test-reminders-out")
    registration = {"eventType": "web.formFilledOut", "_myorg": {"eventName": "user_registration"}}

    def arrive(forms=(), done=()):
        rows = [(i, _at(m), visitor, "user_registration", action) for i, (visitor, m, action) in enumerate(forms)]
        schema = "interaction_id long, occurred_at timestamp, ecid string, form_name string, action string"
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/form_interactions")
        events = [{"_id": f"{v}{m}", "timestamp": _at(m), "identityMap": {"ECID": [{"id": v, "primary": True}]}, **registration} for v, m in done]
        spark.createDataFrame(events, schemas.EXPERIENCE_EVENTS).write.mode("append").parquet(f"{base}/experience_events")
        forms, events = (streams.read_table_stream(spark, base, t) for t in ("form_interactions", "experience_events"))
        streams.run_to_completion(reminders.abandoned_registrations_stream(forms, events, f"{out}/table", f"{out}/checkpoint"))

    def reported(minutes=10**6):
        rows = reminders.read_abandoned_registrations(spark, f"{out}/table", _at(minutes)).collect()
        return sorted((r.ecid, round((r.started_at.astimezone(dt.timezone.utc) - START).total_seconds() / 60), r.field_errors) for r in rows)

    arrive()
    assert reported() == []
    arrive([("a", 0, "start"), ("a", 5, "field_error"), ("a", 31, "field_error"), ("b", 0, "start"), ("c", 0, "start")], [("c", -1), ("b", 30)])
    assert reported(30) == [] and reported(31) == [("a", 0, 1), ("c", 0, 0)]
    arrive([("c", 29, "field_error"), ("a", 60, "start"), ("a", 0, "start")])
    assert reported() == [("a", 0, 1), ("a", 60, 0), ("c", 0, 1)]
    arrive(done=[("a", 12), ("c", 31)])
    assert reported() == [("a", 60, 0), ("c", 0, 1)]
