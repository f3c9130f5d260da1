"""Key reconciliation, keyed upsert, template catalog jobs and audit rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.operators.keys import reconcile_keys, upsert_by_key
from eventlens.plans import audit, templates

T0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def local_df(spark, rows):
    return spark.createDataFrame([(p, s, n, q, T0) for p, s, n, q in rows], schema=schemas.LOCAL_TEMPLATES)


def remote_df(spark, rows):
    return spark.createDataFrame(
        [(i, s, n, q, "owner", T0, T0) for i, s, n, q in rows], schema=schemas.REMOTE_TEMPLATES
    )


def test_reconcile_keys_collapses_duplicates_and_matches_nulls(spark):
    src = spark.createDataFrame([(1, "a"), (1, "a"), (None, "n"), (2, "b")], "k int, v string")
    tgt = spark.createDataFrame([(1, "z"), (None, "m"), (3, "c")], "k int, v string")
    got = {(r.k, r.status) for r in reconcile_keys(src, tgt, ["k"]).collect()}
    assert got == {(1, "MATCH"), (None, "MATCH"), (2, "NEW"), (3, "MISSING")}


def test_upsert_replaces_whole_values_and_keeps_columns(spark):
    target = spark.createDataFrame([(1, "old", 10), (1, "old2", 11), (2, "keep", 20)], "k int, v string, owner int")
    source = spark.createDataFrame([(1, None, 99, 1), (1, "loser", 98, 0), (5, "new", 50, 0)],
                                   "k int, v string, owner int, o int")
    out = upsert_by_key(target, source, ["k"], keep=("owner",), order=F.col("o")).collect()
    got = sorted((r.k, r.v, r.owner, r.action) for r in out)
    assert got == [(1, None, 10, "updated"), (1, None, 11, "updated"), (2, "keep", 20, None), (5, "new", 50, "created")]


def test_template_push_is_idempotent_on_ids_and_text(spark):
    local = local_df(spark, [
        ("s/templates/a/x.sql", "s", "x", "new x"),
        ("s/templates/b/x.sql", "s", "x", "newer x"),
        ("s/templates/a/y.sql", "s", "y", "y text"),
    ])
    remote = remote_df(spark, [("id-x", "s", "x", "old x"), ("id-z", "s", "z", "z text")])
    once = templates.template_push(local, remote)
    rows = {r.name: r for r in once.collect()}
    assert (rows["x"].template_id, rows["x"].sql, rows["x"].action) == ("id-x", "newer x", "updated")
    assert rows["y"].action == "created" and rows["y"].template_id and rows["y"].template_id.startswith("tpl-")
    assert (rows["z"].sql, rows["z"].action) == ("z text", None)
    twice = {r.name: (r.template_id, r.sql) for r in templates.template_push(local, once.drop("action")).collect()}
    assert twice == {n: (r.template_id, r.sql) for n, r in rows.items()}


def test_template_pull_overwrites_shared_paths_only(spark):
    local = local_df(spark, [
        ("s/templates/shared/x.sql", "s", "x", "stale"),
        ("s/templates/cat/x.sql", "s", "x", "category copy"),
    ])
    remote = spark.createDataFrame([
        ("id1", "s", "x", "fresh", "o", T0, T0 + dt.timedelta(days=1)),
        ("id2", "s", "x", "older", "o", T0, None),
        ("id3", "s", "w", None, "o", T0, T0),
    ], schema=schemas.REMOTE_TEMPLATES)
    out = {r.file_path: (r.sql, r.action) for r in templates.template_pull(remote, local).collect()}
    assert out == {
        "s/templates/shared/x.sql": ("fresh", "updated"),
        "s/templates/cat/x.sql": ("category copy", None),
        "s/templates/shared/w.sql": ("", "created"),
    }


def test_content_diff_normalises_bom_crlf_and_trailing_space(spark):
    local = local_df(spark, [("p1", "s", "a", "\ufeffSELECT 1\r\nFROM t  \n\n"), ("p2", "s", "b", "select 1")])
    remote = remote_df(spark, [("r1", "s", "a", "SELECT 1\nFROM t"), ("r2", "s", "b", "SELECT 1"),
                               ("r3", "s", "b", None)])
    out = {(r.file_path, r.template_id): (r.local_chars, r.remote_chars)
           for r in templates.template_content_diff(local, remote).collect()}
    assert out == {("p2", "r2"): (8, 8), ("p2", "r3"): (8, None)}


def test_duplicate_names_ignore_case_and_outer_space(spark):
    local = local_df(spark, [("a", "s", "Daily", "q"), ("b", "s", " daily ", "q"), ("c", "s", "other", "q")])
    remote = remote_df(spark, [("1", "s", "x", "q"), ("2", "s", "x", "q")])
    out = {(r.side, r.name_key): (r.copies, r.variants)
           for r in templates.duplicate_template_names(local, remote).collect()}
    assert out == {("local", "daily"): (2, 2), ("remote", "x"): (2, 1)}


@pytest.mark.parametrize("text,expected", [
    ("SELECT _id FROM experience_events WHERE _acp_year = 2024", set()),
    ("SELECT _id FROM experience_events", {"missing_partition_filter"}),
    ("select 1 from\n\texperience_events_archive", {"missing_partition_filter"}),
    ("SELECT 1 FROM p JOIN experience_events e ON p.k = e._id", set()),
    ("DROP TABLE t", {"DROP"}),
    ("truncate table t", {"TRUNCATE"}),
    ("DELETE FROM experience_events", {"DELETE", "missing_partition_filter"}),
    ("CREATE TABLE t (a INT); ALTER TABLE t ADD COLUMN b INT", {"CREATE", "ALTER"}),
    ("SELECT created_at, is_drop, drop2, éinsert FROM t", set()),
    ("SELECT 1 -- drop later", {"DROP"}),
    ("UPDATE t SET a = 1; MERGE INTO t USING s ON 1=1", set()),
    ("   ", set()),
    (None, set()),
])
def test_audit_rules(spark, text, expected):
    df = spark.createDataFrame([(1, text)], "query_id bigint, sql_text string")
    got = {r.rule for r in audit.findings(df, "query_id", "sql_text").collect()}
    assert got == expected


def test_header_check_reads_comment_lines_only(spark):
    text = "\ufeff-- name: a\r\n--description: b\n--  category:c\nowner: not a comment\n"
    out = templates.template_header_check(local_df(spark, [("p", "s", "a", text)])).collect()
    assert [r.missing_field for r in out] == ["owner"]


def test_table_references_skip_comments_literals_and_ctes(spark):
    sql = ("WITH recent AS (SELECT * FROM experience_events WHERE _acp_year = 2024) "
           "INSERT INTO daily SELECT * FROM recent JOIN profiles p ON 1=1 -- FROM ghost\n"
           "WHERE note = 'from fake'")
    df = spark.createDataFrame([(7, "s", sql)], "query_id bigint, sandbox string, sql_text string")
    out = {(r.table_name, r.access, r.partition_filtered)
           for r in audit.table_references(df, "query_id", "sql_text", "query_log", ("sandbox",)).collect()}
    assert out == {("experience_events", "read", True), ("profiles", "read", None), ("daily", "write", None)}


def test_sandbox_diff_same_text(spark):
    remote = remote_df(spark, [("1", "dev", "a", "q"), ("2", "prod", "a", "q"), ("3", "dev", "b", "q1"),
                               ("4", "prod", "b", "q2"), ("5", "dev", "c", None), ("6", "prod", "d", "q")])
    out = [(r.name, r.status, r.same_text) for r in templates.sandbox_template_diff(remote, "dev", "prod").collect()]
    assert out == [("a", "MATCH", True), ("b", "MATCH", False), ("c", "NEW", False), ("d", "MISSING", False)]
