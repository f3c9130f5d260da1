"""Visits, campaign credit, retention, the funnel and profiles against plain Python."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from eventlens import jobs
from eventlens.plans import journeys
from eventlens.sources.tables import read_events, read_profiles, read_table
from tests.builders import event, events_df

GAP = dt.timedelta(minutes=30)


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def _first(identities, key="ECID"):
    found = (identities or {}).get(key) or [None]
    return found[0] and found[0].id


def _channel(medium, referrer):
    paid = {"cpc": "Paid Search", "email": "Email", "social": "Paid Social"}
    if medium in paid:
        return paid[medium]
    return "Direct" if referrer is None else "Organic Search" if "google" in referrer else "Other"


def _get(row, path):
    for part in path.split("."):
        row = row and row[part]
    return row


def _events(spark, base):
    """Visitor, time and row of every identified event."""
    rows = read_events(spark, base).collect()
    found = [(_first(r.identityMap), r.timestamp, r) for r in rows]
    return [f for f in found if f[0] is not None and f[1] is not None]


def _registers(row):
    return row.eventType == "web.formFilledOut" and _get(row, "_myorg.eventName") == "user_registration"


def _registered(events):
    first = {}
    for who, when, row in events:
        if _registers(row):
            first[who] = min(when, first.get(who, when))
    return first


def _sessions(events):
    per_visitor = defaultdict(list)
    for who, when, row in events:
        per_visitor[who].append((when, row))
    for who, rows in per_visitor.items():
        rows.sort(key=lambda r: r[0])
        visits = []
        for when, row in rows:
            if not visits or when - visits[-1][-1][0] > GAP:
                visits.append([])
            visits[-1].append((when, row))
        for visit in visits:
            pages = [(when, _get(r, "web.webPageDetails.name")) for when, r in visit if _get(r, "web.webPageDetails.name") is not None]
            start, end = visit[0][0], visit[-1][0]
            channels = [_channel(_get(r, "_myorg.marketing.utmMedium"), _get(r, "web.webReferrer.URL")) for when, r in visit if when == start]
            yield (who, start, end, len({r["_id"] for _, r in visit}), min(pages)[1] if pages else None, max(pages)[1] if pages else None, min(channels))


def test_sessions(spark, base):
    got = [tuple(r) for r in jobs.visitor_sessions(spark, base).collect()]
    assert got and sorted(got, key=str) == sorted(_sessions(_events(spark, base)), key=str)


def test_resent_event_counts_once_per_visit(spark):
    rows = [event("a", "2024-01-01 10:29:59"), event("a", "2024-01-01 10:30:01"), event("b", "2024-01-01 10:59:59"), event("a", "2024-01-01 11:30:00")]
    got = journeys.visitor_sessions(events_df(spark, rows)).orderBy("session_start").collect()
    assert [r.events for r in got] == [2, 1]


def test_campaign_credit(spark, base):
    events = _events(spark, base)
    registered, touches = _registered(events), defaultdict(list)
    for who, when, row in events:
        campaign = _get(row, "_myorg.marketing.utmCampaign")
        if campaign is not None and who in registered and registered[who] - dt.timedelta(days=30) <= when <= registered[who]:
            touches[who].append((when, campaign))
    want = defaultdict(lambda: [0, 0, 0, 0.0])
    for seen in touches.values():
        for campaign in {c for _, c in seen}:
            want[campaign][0] += 1
            want[campaign][3] += 1 / len({c for _, c in seen})
        want[min(seen)[1]][1] += 1
        want[min(c for when, c in seen if when == max(seen)[0])][2] += 1
    got = {r[0]: list(r[1:]) for r in jobs.campaign_touch_attribution(spark, base).collect()}
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_retention(spark, base):
    events = _events(spark, base)
    monday = lambda t: t.date() - dt.timedelta(days=t.weekday())
    cohort, active = {who: monday(when) for who, when in _registered(events).items()}, defaultdict(set)
    for who, when, _ in events:
        if who in cohort and monday(when) >= cohort[who]:
            active[cohort[who], (monday(when) - cohort[who]).days // 7].add(who)
    want = {(*k, len(active[k[0], 0]), len(v), len(v) / len(active[k[0], 0])) for k, v in active.items()}
    assert {tuple(r) for r in jobs.registration_cohort_retention(spark, base).collect()} == want


def test_funnel(spark, base):
    steps = defaultdict(lambda: defaultdict(list))
    for r in read_table(spark, base, "form_interactions").collect():
        if r.ecid is not None and r.occurred_at is not None and r.form_name == "user_registration":
            steps[r.ecid, r.occurred_at.date()][r.action].append((r.occurred_at, _channel(r.utm_medium, r.referrer_url)))
    for who, when, row in _events(spark, base):
        if _registers(row):
            steps[who, when.date()]["done"].append((when, ""))
    want = defaultdict(lambda: [0, 0, 0])
    for (_, day), s in steps.items():
        if s["view"]:
            viewed, channel = min(s["view"])
            started = min((t for t, _ in s["start"] if t >= viewed), default=None)
            done = started is not None and any(t >= started for t, _ in s["done"])
            for i, reached in enumerate([True, started is not None, done]):
                want[day, channel][i] += reached
    assert {(r[0], r[1]): list(r[2:]) for r in jobs.registration_funnel(spark, base).collect()} == want


def test_customer_profiles(spark, base):
    rows = defaultdict(list)
    for r in read_profiles(spark, base).collect():
        if _first(r.identityMap, "CRMID") is not None:
            rows[_first(r.identityMap, "CRMID")].append(r)
    low = lambda v: (v is not None, v)
    want = set()
    for who, mine in rows.items():
        age = lambda r: low(_get(r, "_repo.modifyDate"))
        names = [(age(r), low(_get(r, "person.name.firstName")), low(_get(r, "person.name.lastName"))) for r in mine]
        names = [n for n in names if n[1][0] or n[2][0]]
        lands = [(age(r), _get(r, "homeAddress.countryCode")) for r in mine if _get(r, "homeAddress.countryCode") is not None]
        ids = lambda key: tuple(sorted({i.id for r in mine for i in (r.identityMap.get(key) or []) if i and i.id is not None}))
        made = [_get(r, "_repo.createDate") for r in mine if _get(r, "_repo.createDate")]
        changed = [_get(r, "_repo.modifyDate") for r in mine if _get(r, "_repo.modifyDate")]
        name = max(names) if names else (None, (0, None), (0, None))
        want.add((who, name[1][1], name[2][1], max(lands)[1] if lands else None, ids("ECID"), ids("Email"), min(made, default=None), max(changed, default=None)))
    got = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in jobs.customer_profiles(spark, base).collect()}
    assert got == want
