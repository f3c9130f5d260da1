"""Tables named by queries, and the shapes of repeated queries."""

import os
import re
from collections import defaultdict

import pytest

from eventlens import jobs
from eventlens.functions.querytext import query_shape
from eventlens.plans import audit
from eventlens.sources.tables import read_query_log, read_remote_templates

CASES = [
    ("MERGE INTO a USING b ON a.i = b.i WHEN MATCHED THEN UPDATE SET x=1", "b", "a"),
    ("INSERT INTO TABLE t SELECT * FROM a, b", "a b", "t"),
    ("SELECT EXTRACT(YEAR FROM ts) FROM `q`", "q", ""),
    ("DELETE FROM t", "", "t"),
    ("SELECT '--' AS x, y FROM t2 JOIN t3 USING (id) -- FROM t4", "t2 t3", ""),
    ("CREATE OR REPLACE VIEW v AS SELECT * FROM t", "t", "v"),
    ("UPDATE s.t SET x = 1 WHERE i IN (SELECT i FROM u)", "u", "s.t"),
    ("SELECT * FROM a AS x, \"S\".\"B\" y WHERE x.i IS DISTINCT FROM y.i", "a s.b", ""),
    ("WITH c AS (SELECT 1 FROM a), d (i) AS (SELECT 2 FROM c) SELECT * FROM d; SELECT * FROM c", "a c", ""),
    ("DROP TABLE IF EXISTS t; TRUNCATE TABLE u; CREATE TABLE IF NOT EXISTS w (i int)", "", "t u w"),
    ("INSERT INTO t (a, b) VALUES (1, 'x; DROP TABLE y')", "", "t"),
    ("SELECT * FROM (SELECT * FROM a) s, generate_series(1, 2)", "a", ""),
    ("", "", ""), (None, "", ""),
]


def test_tables_read_and_written(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, text string")
    got = defaultdict(list)
    for r in audit.table_references(df, "id", "text", "log").collect():
        got[int(r.ref_id), r.access].append(r.table_name)
    for i, (text, reads, writes) in enumerate(CASES):
        assert (sorted(got[i, "read"]), sorted(got[i, "write"])) == (reads.split(), writes.split()), text


def test_partition_filter_is_judged_per_statement(spark):
    one, other = "select 1 from experience_events where _acp_year = 2024", "select 1 from experience_events"
    df = spark.createDataFrame([(1, one), (2, f"{one}; {other}")], "id int, text string")
    assert {(r.ref_id, r.partition_filtered) for r in audit.table_references(df, "id", "text", "log").collect()} == {("1", True), ("2", False)}


def _shape(text):
    """Character by character."""
    out, i = "", 0
    while i < len(text):
        c = text[i]
        if text.startswith("--", i):
            i = text.find("\n", i) if "\n" in text[i:] else len(text)
            out += " "
        elif text.startswith("/*", i):
            end = text.find("*/", i + 2)
            i = len(text) if end < 0 else end + 2
            out += " "
        elif c in "'\"":
            i += 1
            while i < len(text) and text[i] != c:
                i += 2 if text[i] == "\\" else 1
            i += 1
            out += "?"
        elif c.isalnum() or c in "_.":
            start = i
            while i < len(text) and (text[i].isalnum() or text[i] in "_."):
                i += 1
            out += "?" if text[start] in "0123456789" else text[start:i]
        else:
            out += c
            i += 1
    out = "".join(c.lower() if "A" <= c <= "Z" else c for c in out)
    return re.sub("[ \t\r\n]+", " ", out).strip(" ;")


def test_shapes(spark):
    # Made-up texts, some of them broken on purpose.
    texts = ["SELECT 'a\\'b' , 1.5e3,t1 -- x's\n;; ", "a/*b", "x'", "x'\\", "/*/ a */ b", "É - / 'é' 5", "\"a'b\" --", "'" + "\\x" * 50_000, "a - 1 " * 20_000, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(query_shape(df.t)).collect()] == [_shape(t) for t in texts]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_template_candidates(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    runs, saved = defaultdict(list), defaultdict(int)
    for r in {r.query_id: r for r in read_query_log(spark, base).collect()}.values():
        if r.template_id is None and r.sql_text is not None:
            runs[_shape(r.sql_text)].append(r)
    for r in read_remote_templates(spark, base).collect():
        saved[_shape(r.sql or "")] += r.sql is not None
    want = {
        (s, len(q), len({r.submitted_by for r in q} - {None}), sum(r.duration_ms or 0 for r in q), max(r.submitted_at for r in q), saved[s])
        for s, q in runs.items()
        if len(q) > 1 and re.match(r"(select|with)\b", s) and not re.search(r"\b(drop|truncate|delete|insert|create|alter)\b", s)
    }
    assert {tuple(r) for r in jobs.template_candidates(spark, base).collect()} == want
