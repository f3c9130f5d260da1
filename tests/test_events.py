"""Edge cases of the event reports on hand-built rows."""

from __future__ import annotations

import datetime as dt


from eventlens.functions.identity import ecid
from eventlens.plans import activity, churn, quality, registrations
from tests.builders import event, events_df, ids, registration, ts

AS_OF = "2024-01-31 00:00:00"


def naive(text):
    """Collected timestamps come back as naive UTC wall-clock values (the tests run in UTC)."""
    return ts(text).replace(tzinfo=None)


def test_identity_extraction_tolerates_dirty_maps(spark):
    rows = [
        event("a", identity=None),
        event("b", identity={}),
        event("c", identity={"ecid": ids("x")}),
        event("d", identity={"ECID": []}),
        event("e", identity={"ECID": [(None, True)]}),
        event("f", identity={"ECID": [("first", False), ("second", True)]}),
    ]
    got = {r._id: r.ecid for r in events_df(spark, rows).select("_id", ecid().alias("ecid")).collect()}
    assert got == {"a": None, "b": None, "c": None, "d": None, "e": None, "f": "first"}


def test_registration_window_edge_and_channel_rules(spark):
    rows = [
        registration("edge", "2024-01-24 00:00:00", medium="cpc"),
        registration("early", "2024-01-23 23:59:59", medium="cpc"),
        registration("email-first", "2024-01-25 00:00:00", medium="email", referrer="https://google.example/"),
        registration("social", "2024-01-25 00:00:01", medium="social"),
        registration("upper", "2024-01-25 00:00:02", medium="CPC", referrer="https://GOOGLE.example/"),
        registration("organic", "2024-01-25 00:00:03", referrer="https://www.google.com/search"),
        registration("empty", "2024-01-25 00:00:04", medium="CPC", referrer=""),
        registration("direct", "2024-01-25 00:00:05", medium="CPC", referrer=None),
        registration("future", "2024-02-01 00:00:00", referrer="https://news.example/"),
        registration("anon", "2024-01-25 00:00:06", visitor=None),
        event("other-name", "2024-01-25", "web.formFilledOut", event_name="User_Registration"),
    ]
    out = registrations.registration_attribution(events_df(spark, rows), AS_OF)
    got = [(r.registration_ts, r.acquisition_channel) for r in out.collect()]
    channels = {t.isoformat(): c for t, c in got}
    assert len(got) == 8
    assert [t for t, _ in got] == sorted((t for t, _ in got), reverse=True)
    assert set(channels.values()) == {"Paid Search", "Email", "Paid Social", "Organic Search", "Other", "Direct"}
    stamps = {t for t, _ in got}
    assert naive("2024-01-24 00:00:00") in stamps and naive("2024-01-23 23:59:59") not in stamps
    assert channels[naive("2024-01-25 00:00:00").isoformat()] == "Email"
    assert channels[naive("2024-01-25 00:00:04").isoformat()] == "Other"
    assert channels[naive("2024-01-25 00:00:05").isoformat()] == "Direct"
    bounded = registrations.registration_attribution(events_df(spark, rows), AS_OF, bounded=True)
    assert bounded.count() == 7


def test_same_year_partition_cuts_december(spark):
    rows = [registration("dec", "2023-12-30 10:00:00"), registration("jan", "2024-01-02 10:00:00")]
    df = events_df(spark, rows)
    same = registrations.registration_attribution(df, "2024-01-03", bounded=True)
    cross = registrations.registration_attribution(df, "2024-01-03", same_year_only=False, bounded=True)
    assert same.count() == 1 and cross.count() == 2


def test_daily_active_users_groups_nulls_and_counts_repeats(spark):
    rows = [
        event("1", "2024-01-30 01:00:00", identity="v1", device="desktop"),
        event("1", "2024-01-30 01:00:00", identity="v1", device="desktop"),
        event("2", "2024-01-30 02:00:00", identity="v1", device="phone"),
        event("3", "2024-01-30 03:00:00", identity="v2", device=None),
        event("4", "2024-01-30 03:00:00", identity=None, device=None),
    ]
    got = {(r.device_type, r.unique_users, r.total_events)
           for r in activity.daily_active_users(events_df(spark, rows), AS_OF).collect()}
    assert got == {("desktop", 1, 2), ("phone", 1, 1), (None, 1, 1)}


def _churn_rows(lookback):
    return [
        event("a1", "2023-11-02 10:00:00", identity="va", page="a"),
        event("a2", "2023-11-02 11:00:00", identity="va", page="b"),
        event("a3", "2023-11-02 12:00:00", identity="va", page=None, channel=None),
        event("t1", "2023-12-01 09:00:00", identity="vt", page="x", channel=None),
        event("t2", "2023-12-01 09:00:00", identity="vt", page="y", channel=None),
        event("edge", "2023-12-02 00:00:00", identity="ve"),
        event("b", "2023-12-01 23:59:59", identity="vb"),
        event("c1", "2023-11-01 00:00:00", identity="vc1"),
        event("c2", "2023-08-04 00:00:00", identity="vc2"),
        event("c3", "2023-08-03 00:00:00", identity="vc3"),
    ]


def test_churn_last_known_values_and_tiers(spark):
    df = events_df(spark, _churn_rows(365)).repartition(3)
    out = {r.ecid: r for r in churn.churn_segments(df, AS_OF, lookback_days=365).collect()}
    assert "ve" not in out
    assert out["vb"].days_inactive == 61 and out["vb"].churn_segment == "at_risk"
    assert out["va"].last_page == "b" and out["va"].last_channel == "web"
    assert out["vt"].last_page == "y" and out["vt"].last_channel == "unknown"
    assert (out["va"].days_inactive, out["va"].churn_segment) == (90, "at_risk")
    assert (out["vc1"].days_inactive, out["vc1"].churn_segment) == (91, "churned")
    assert (out["vc2"].days_inactive, out["vc2"].churn_segment) == (180, "churned")
    assert (out["vc3"].days_inactive, out["vc3"].churn_segment) == (181, "deeply_churned")
    default = {r.churn_segment for r in churn.churn_segments(df, AS_OF).collect()}
    assert default == {"at_risk"}


def test_churn_exactly_sixty_days_by_calendar(spark):
    df = events_df(spark, [event("x", "2023-12-02 11:00:00", identity="v")])
    out = churn.churn_segments(df, "2024-01-31 12:00:00").collect()
    assert [(r.days_inactive, r.churn_segment) for r in out] == [(60, "at_risk")]


def test_rolling_active_users_counts_each_visitor_once_per_date(spark):
    rows = [
        event("1", "2024-01-01 10:00:00", identity="a"),
        event("2", "2024-01-01 11:00:00", identity="a"),
        event("3", "2024-01-05 10:00:00", identity="a"),
        event("4", "2024-01-20 10:00:00", identity="b"),
        event("5", "2023-12-10 10:00:00", identity="c", acp_year=2024),
    ]
    out = {r.activity_date: r for r in activity.rolling_active_users(events_df(spark, rows), AS_OF).collect()}
    assert len(out) == 30
    d = dt.date
    assert (out[d(2024, 1, 1)].dau, out[d(2024, 1, 1)].wau, out[d(2024, 1, 1)].mau) == (1, 1, 2)
    assert (out[d(2024, 1, 7)].dau, out[d(2024, 1, 7)].wau, out[d(2024, 1, 7)].mau) == (0, 1, 2)
    assert (out[d(2024, 1, 12)].wau, out[d(2024, 1, 12)].mau) == (0, 1)
    assert (out[d(2024, 1, 20)].dau, out[d(2024, 1, 20)].mau) == (1, 2)
    for r in out.values():
        assert r.dau <= r.wau <= r.mau


def test_duplicate_event_report_tells_copies_from_versions(spark):
    rows = [
        event("same"), event("same"),
        event("resend", "2024-01-30 12:00:00"), event("resend", "2024-01-30 12:00:03"),
        event("once"),
    ]
    out = {r._id: (r.copies, r.versions) for r in quality.duplicate_event_report(events_df(spark, rows)).collect()}
    assert out == {"same": (2, 1), "resend": (2, 2)}


def test_identity_coverage_reasons_add_up(spark):
    rows = [
        event("a", identity=None), event("b", identity={"Email": ids("m")}), event("c", identity={"ECID": []}),
        event("d", identity={"ECID": [(None, True)]}), event("e", identity="v"), event("f", when=None, identity="v"),
    ]
    out = quality.identity_coverage(events_df(spark, rows)).collect()
    totals = {k: sum(getattr(r, k) for r in out) for k in
              ("total_events", "identified", "null_map", "no_ecid_key", "empty_ecid", "null_first_id")}
    assert totals == {"total_events": 6, "identified": 2, "null_map": 1, "no_ecid_key": 1, "empty_ecid": 1,
                      "null_first_id": 1}
    assert any(r.event_date is None for r in out)


def test_partition_year_check_flags_late_and_missing(spark):
    rows = [event("a", "2023-12-31 23:00:00", acp_year=2024), event("b", None, acp_year=2024), event("c")]
    out = {(r.acp_year, r.event_year): (r.rows, r.later_partition)
           for r in quality.partition_year_check(events_df(spark, rows)).collect()}
    assert out == {(2024, 2023): (1, True), (2024, None): (1, None)}


def test_first_registration_ties_go_to_smaller_id(spark):
    rows = [registration("b", "2024-01-10 00:00:00", medium="cpc"), registration("a", "2024-01-10 00:00:00",
                                                                                 medium="email"),
            registration("c", "2024-02-10 00:00:00")]
    out = registrations.first_registrations(events_df(spark, rows), AS_OF).collect()
    assert [(r.acquisition_channel, r.registrations) for r in out] == [("Email", 2)]
    assert out[0].first_registration_ts == naive("2024-01-10 00:00:00")


def test_flatten_keeps_every_row_and_null_parents(spark):
    rows = [event("a"), event("a"), ("z", None, None, None, None, None, None, None, None, None, 2024)]
    flat = quality.flatten_events(events_df(spark, rows)).collect()
    assert len(flat) == 3
    assert [r for r in flat if r._id == "z"][0].page_name is None


def test_time_only_reports_count_rows_in_any_partition(spark):
    # A row filed under an earlier year's partition than its timestamp.
    rows = [event("odd", "2024-01-20 10:00:00", identity="v", acp_year=2022), event("ok", "2024-01-20 11:00:00", identity="w")]
    df = events_df(spark, rows)
    rolling = {r.activity_date: r.dau for r in activity.rolling_active_users(df, AS_OF).collect()}
    assert rolling[dt.date(2024, 1, 20)] == 2
    dau = activity.daily_active_users(df, AS_OF).collect()
    assert [r.unique_users for r in dau] == [1]
