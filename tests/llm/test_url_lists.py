"""Captures judged by dated lists, against following every entry by hand."""

import random
from datetime import datetime, timedelta

from eventlens.llm.url_lists import judge_captures, rule_intervals

START = datetime(2024, 1, 1)
ENTRY = "list_name string, rule string, action string, listed_at timestamp"
CAPTURE = "url string, fetched_at timestamp, rule string, lists int"


def _covers(rule, url):
    host, _, path = url.split("://")[1].split("?")[0].partition("/")
    wanted, _, start = rule.partition("/")
    steps = [s for s in start.split("/") if s]
    return ("." + host).endswith("." + wanted) and [s for s in path.split("/") if s][: len(steps)] == steps


def test_captures_equal_replaying_the_lists(spark):
    rng = random.Random(9)
    at = lambda: START + timedelta(hours=rng.randrange(200))
    rules = ["a.example", "b.a.example", "a.example/x", "c.example/x/y", "example", "ple"]
    entries = list({(l, r, t): (l, r, rng.choice(["add", "remove"]), t) for l, r, t in ((rng.choice("pq"), rng.choice(rules), at()) for _ in range(80))}.values())
    urls = [f"https://{h}.example{p}" for h in ("a", "b.a", "c", "xa") for p in ("", "/", "/x", "/x/y?q=/z", "/xy/x")]
    captures = [(rng.choice(urls), at(), "kept", 1) for _ in range(300)]
    got = judge_captures(spark.createDataFrame(captures, CAPTURE), spark.createDataFrame(entries, ENTRY)).collect()
    assert len(got) == len(captures)
    for r in got:
        state = {}
        for name, rule, action, when in sorted(entries, key=lambda e: e[3]):
            if when <= r.fetched_at and _covers(rule, r.url):
                state[name, rule] = action == "add"
        held = [k for k, on in state.items() if on]
        assert (r.blocked, r.lists, r.rules, r.rule) == (bool(held), sorted({n for n, _ in held}), sorted({x for _, x in held}), "kept")


def test_odd_rows(spark):
    day = lambda n: START + timedelta(days=n)
    entries = [("p", "A.example/", "add", day(1)), ("p", "a.example", "add", day(2)), ("p", "a.example", "remove", day(3)), ("p", "a.example", "add", day(3)),
               ("p", None, "add", day(1)), ("p", "b.example", "add", None), ("p", "b.example", "maybe", day(1))]
    entries = spark.createDataFrame(entries + entries, ENTRY)
    assert [(r.since.day, r.until.day) for r in rule_intervals(entries).orderBy("since").collect()] == [(2, 3), (3, 4)]
    rows = [("http://u:p@A.EXAMPLE.:80/x", day(2), "r", 1)] * 2 + [("a.example", day(3), "r", 1), (None, day(2), "r", 1), ("http://a.example", None, "r", 1), ("http://b.example", day(2), "r", 1), ("", day(2), "r", 1)]
    judged = judge_captures(spark.createDataFrame(rows, CAPTURE), entries)
    assert sorted(r.blocked for r in judged.collect()) == [False] * 5 + [True] * 2
    assert judged.columns == ["url", "fetched_at", "rule", "blocked", "lists", "rules"]
    assert judge_captures(judged.limit(0), entries).count() == 0


def test_no_python_in_the_plan(spark):
    plan = judge_captures(spark.createDataFrame([], CAPTURE), spark.createDataFrame([], ENTRY))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
