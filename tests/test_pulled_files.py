"""Pulled templates as files, the registries of push and pull, and the pruned log merge."""

import os

from eventlens import jobs
from eventlens.plans import templates
from eventlens.sources import job_dir, read_remote_templates
from eventlens.sources.storage import write_files


def test_every_pulled_template_is_a_file(spark, data_dir, monkeypatch):
    out = job_dir(spark, "test-pull")
    monkeypatch.setattr(jobs, "job_dir", lambda *_: out)
    base = os.path.join(data_dir, "sf0.001")
    want = {r.file_path: r.sql for r in jobs.template_pull(spark, base).where("action is not null").collect()}
    root = out.removeprefix("file:") + "/files"
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if not name.endswith(".crc"):
                with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
                    found[os.path.relpath(os.path.join(folder, name), root)] = f.read()
    assert want and found == want
    registry = spark.read.parquet(f"{out}/registry").collect()
    sql = {r.template_id: r.sql or "" for r in read_remote_templates(spark, base).collect()}
    assert {r.file_path: sql[r.template_id] for r in registry} == want and len(registry) == len(want)


def test_files_stay_under_their_root(spark):
    root = job_dir(spark, "test-files")
    rows = [("../a.sql", "x"), ("b/./\u00e9 .sql", ""), (None, "y")]
    write_files(spark.createDataFrame(rows, "file_path string, sql string"), root)
    base = root.removeprefix("file:")
    assert os.path.exists(f"{base}/%2E%2E/a.sql") and os.path.exists(f"{base}/b/%2E/\u00e9 .sql")


def test_push_registry_names_the_winning_file(spark):
    local = spark.createDataFrame([("s", "a", "q1", "p1"), ("s", "a", "q2", "p2"), ("s", "b", "q", "p3")], "sandbox string, name string, sql string, file_path string")
    remote = spark.createDataFrame([("1", "s", "a", "old")], "template_id string, sandbox string, name string, sql string").selectExpr(
        "*", "cast(null as string) owner", "current_timestamp() created_at", "current_timestamp() updated_at"
    )
    got = {(r.name, r.file_path, r.action) for r in templates.push_registry(local, templates.template_push(local, remote)).collect()}
    assert got == {("a", "p2", "updated"), ("b", "p3", "created")}
