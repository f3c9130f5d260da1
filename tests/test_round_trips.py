"""Whole-table properties of the jobs whose result is not fixed exactly: the smoke sample
and the template push and pull, checked as round trips on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.plans import activity, templates
from eventlens.sources import read_events, read_local_templates, read_remote_templates


def test_event_sample_rows_come_from_the_year_partition(spark, sf001):
    events = read_events(spark, sf001)
    sample = activity.event_sample(events, "2024-01-31", n=10)
    rows = sample.collect()
    in_year = events.where(F.col("_acp_year") == 2024).select("timestamp", "eventType", "_id")
    assert len(rows) == min(10, in_year.count())
    assert sample.exceptAll(in_year).count() == 0
    ordered = activity.event_sample(events, "2024-01-31", n=10, order_by=["_id"]).collect()
    assert [r._id for r in ordered] == sorted(r._id for r in in_year.orderBy("_id").limit(10).collect())


def test_push_then_diff_has_nothing_new_and_is_stable(spark, sf001):
    local, remote = read_local_templates(spark, sf001), read_remote_templates(spark, sf001)
    pushed = templates.template_push(local, remote).cache()
    after = templates.template_diff(local, pushed)
    assert after.where(F.col("status") == "NEW").count() == 0
    assert pushed.count() == remote.count() + templates.template_diff(local, remote).where(
        F.col("status") == "NEW").count()
    assert pushed.where(F.col("template_id").isNull()).count() == 0
    assert pushed.select("template_id").distinct().count() == pushed.count()
    again = templates.template_push(local, pushed.drop("action"))
    cols = ["template_id", "sandbox", "name", "sql"]
    assert again.select(*cols).exceptAll(pushed.select(*cols)).count() == 0
    # Every pushed key now carries the text of its winning file (greatest path).
    winners = local.groupBy("sandbox", "name").agg(F.max(F.struct("file_path", "sql")).alias("w"))
    check = pushed.join(winners, ["sandbox", "name"]).where(~F.col("sql").eqNullSafe(F.col("w.sql")))
    assert check.count() == 0


def test_pull_places_every_service_template_under_shared(spark, sf001):
    local, remote = read_local_templates(spark, sf001), read_remote_templates(spark, sf001)
    pulled = templates.template_pull(remote, local).cache()
    paths = remote.select(templates.shared_path(F.col("sandbox"), F.col("name")).alias("file_path")).distinct()
    assert paths.join(pulled, "file_path", "left_anti").count() == 0
    assert pulled.count() == local.count() + paths.join(local, "file_path", "left_anti").count()
    untouched = pulled.where(F.col("action").isNull()).select("file_path", "sql")
    assert untouched.exceptAll(local.select("file_path", "sql")).count() == 0
