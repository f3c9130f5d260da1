"""Drift between promoted template copies against a count of lines in plain Python."""

import re
from collections import Counter

import pytest

from eventlens.plans.templates import sandbox_promotion_diff, template_content_diff
from eventlens.sources.tables import read_remote_templates


def _body(sql):
    lines = (sql or "").removeprefix("\uFEFF").replace("\r\n", "\n").rstrip(" \t\r\n").split("\n")
    while lines and re.fullmatch(r"--.*|[ \t]*", lines[0], re.S):
        lines.pop(0)
    return lines


def _by_hand(rows):
    copies = {}
    for r in sorted(rows, key=lambda r: (r.updated_at is not None, r.updated_at and r.updated_at.timestamp(), r.template_id)):
        org, _, stage = r.sandbox.rpartition("-")
        if stage in ("dev", "stage", "prod") and "-" in r.sandbox:
            copies.setdefault((org, r.name), {})[stage] = (r.template_id, _body(r.sql))
    for key, c in copies.items():
        apart = lambda a, b: sum(((Counter(c[a][1]) - Counter(c[b][1])) + (Counter(c[b][1]) - Counter(c[a][1]))).values()) if a in c and b in c else None
        same = len(c) == 3 and c["dev"][1] == c["stage"][1] == c["prod"][1]
        yield (*key, *(c.get(s, (None,))[0] for s in ("dev", "stage", "prod")), apart("dev", "stage"), apart("stage", "prod"), apart("dev", "prod"), same)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_drift_equals_a_plain_count(spark, data_dir, folder):
    remote = read_remote_templates(spark, f"{data_dir}/{folder}")
    got = {tuple(r) for r in sandbox_promotion_diff(remote).collect()}
    assert got and got == set(_by_hand(remote.collect()))


def test_headers_blank_texts_and_order(spark):
    rows = [("o-dev", "t", "1", "-- a\r\n\r\nselect 1\r\nfrom x  \n"), ("o-stage", "t", "2", "select 1\nfrom x"), ("o-prod", "t", "3", "from x\nselect 1"), ("o-dev", "u", "4", None), ("o-qa", "t", "5", "x")]
    remote = spark.createDataFrame(rows, "sandbox string, name string, template_id string, sql string").selectExpr("*", "cast(null as timestamp) updated_at")
    assert {tuple(r) for r in sandbox_promotion_diff(remote).collect()} == {
        ("o", "t", "1", "2", "3", 0, 0, 0, False), ("o", "u", "4", None, None, None, None, None, False)
    }


def test_names_that_are_null_are_one_name(spark):
    rows = [("o-dev", None, "1", "a\nb"), ("o-stage", None, "2", "a\nc"), ("o-prod", None, "3", "a\nc")]
    remote = spark.createDataFrame(rows, "sandbox string, name string, template_id string, sql string").selectExpr("*", "cast(null as timestamp) updated_at")
    assert [tuple(r) for r in sandbox_promotion_diff(remote).collect()] == [("o", None, "1", "2", "3", 2, 0, 2, False)]


def test_a_service_template_without_text_always_differs(spark):
    local = spark.createDataFrame([("s", "a", "f1", None), ("s", "b", "f2", "x"), ("s", "c", "f3", "x")], "sandbox string, name string, file_path string, sql string")
    remote = spark.createDataFrame([("s", "a", "1", None), ("s", "b", "2", None), ("s", "c", "3", "x ")], "sandbox string, name string, template_id string, sql string")
    assert sorted(r.name for r in template_content_diff(local, remote).collect()) == ["a", "b"]
