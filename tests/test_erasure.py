"""Erasure against hand-made persons, and what is left of them."""

from eventlens.plans.erasure import erase_inactive_persons
from eventlens.sources.storage import job_dir
from tests.builders import event, events_df, ids, profile, profiles_df, ts

OLD, EDGE, NEW = "2023-05-01 00:00:00", "2023-08-04 00:00:00", "2024-01-05 00:00:00"


def test_silent_persons_leave_both_tables(spark):
    events = events_df(spark, [
        event("1", OLD, identity={"ECID": ids("a", "b")}), event("2", None, identity={"ecid": ids("b")}),
        event("2", None, identity={"ecid": ids("b")}),
        event("3", OLD, identity="c"), event("4", NEW, identity={"Email": ids("m")}),  # one person by a profile
        event("5", EDGE, identity="edge"), event("6", None, identity="undated"),
        event("7", OLD, identity=None), event("8", OLD, identity={"Other": ids("a")}),
        event("9", OLD, identity={"ECID": None, "CRMID": [None, (None, True)]}), event("10", OLD, identity={"CRMID": ids("c")}),
    ])
    profiles = profiles_df(spark, [
        profile({"EMAIL": ids("x"), "Ecid": ids("b")}), profile({"ECID": ids("c"), "Email": ids("m")}), profile(None), profile({"CRMID": ids("a")}),
    ])
    path = job_dir(spark, "erasure-test")
    for _ in range(2):  # the second run finds what the first has written
        receipts = erase_inactive_persons(events, profiles, path)
        assert sorted((r.person_id, r.last_event_ts.timestamp(), r.event_rows, r.profile_rows) for r in receipts.collect()) == [
            ("CRMID:c", ts(OLD).timestamp(), 1, 0), ("ECID:a", ts(OLD).timestamp(), 3, 1),
        ]
        kept = spark.read.schema(events.schema).parquet(f"{path}/events")
        assert sorted(kept.collect(), key=str) == sorted(events.where("_id not in ('1', '2', '10')").collect(), key=str)
        left = spark.read.schema(profiles.schema).parquet(f"{path}/profiles").collect()
        assert sorted(left, key=str) == sorted(profiles.collect()[1:], key=str)


def test_empty_tables(spark):
    assert erase_inactive_persons(events_df(spark, []), profiles_df(spark, []), job_dir(spark, "erasure-test")).count() == 0
