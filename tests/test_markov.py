"""Campaign credit against following the chain step by step without each campaign."""

from collections import Counter, defaultdict

import pytest

from eventlens.functions.identity import ecid
from eventlens.plans.journeys import markov_campaign_credit
from eventlens.sources import read_events


def _credit(rows):
    """rows: (visitor, time, campaign, registers)."""
    seen = defaultdict(set)
    for visitor, at, campaign, registers in rows:
        if visitor and at:
            seen[visitor].add((at, campaign, registers))
    steps, members = Counter(), Counter()
    for touches in seen.values():
        end = min((at for at, _, r in touches if r), default=None)
        path = [c for _, c in sorted({(at, c) for at, c, _ in touches if c is not None and (end is None or at <= end)})]
        if path:
            members.update(set(path))
            places = [("start",), *path, ("registered",) if end else ("lost",)]
            steps.update(zip(places, places[1:]))
    total = Counter()
    for (a, _), n in steps.items():
        total[a] += n

    def chance(without):
        at = defaultdict(float, {("start",): 1.0})
        for _ in range(2000):
            after = defaultdict(float)
            for (a, b), n in steps.items():
                after[("lost",) if b == without else b] += at[a] * n / total[a]
            for end in ("registered",), ("lost",):
                after[end] += at[end]
            at = after
        return at["registered",]

    journeys, usual = total["start",], chance(None)
    return {c: (n, journeys * (usual - chance(c))) for c, n in members.items()}


def _found(events):
    return {r.utm_campaign: (r.journeys, pytest.approx(r.lost_registrations, abs=1e-6)) for r in markov_campaign_credit(events).collect()}


def test_credit_equals_a_walk_without_each_campaign(spark, sf0001):
    events = read_events(spark, sf0001).limit(900)
    # Few campaigns, so that journeys meet.
    events = events.withColumn("_myorg", events["_myorg"].withField(
        "marketing", events["_myorg.marketing"].withField("utmCampaign", events["_myorg.marketing.utmCampaign"].substr(1, 2))))
    form = "coalesce(eventType = 'web.formFilledOut' and _myorg.eventName = 'user_registration', false)"
    rows = events.select(ecid(), "timestamp", "_myorg.marketing.utmCampaign").collect()
    flags = [r[0] for r in events.selectExpr(form).collect()]
    want = _credit([(*r, f) for r, f in zip(rows, flags)])
    assert len(want) > 5 and _found(events.unionByName(events)) == want


def test_no_journeys(spark, sf0001):
    assert markov_campaign_credit(read_events(spark, sf0001).where("false")).count() == 0
