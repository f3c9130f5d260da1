"""Building blocks: nested projection, two-stage counts, identity join, sorts and limits."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.operators.relational import (
    count_events, count_non_null, count_unique_users, filter_event_kind, filter_inactive, filter_year_partition,
    join_identity, last_seen, limit_rows, project_nested, sort_desc,
)
from tests.builders import event, events_df, registration


def test_project_nested_flattens_and_keeps_null_parents(spark):
    df = events_df(spark, [event("a", channel="web"), ("b", None, None, None, None, None, None, None, None, None, 2024)])
    out = {r.id: (r.channel, r.url) for r in project_nested(df, {
        "id": "_id", "channel": "channel.typeAtSource", "url": "web.webReferrer.URL"}).collect()}
    assert out == {"a": ("web", None), "b": (None, None)}


def test_counts_agree_with_direct_aggregates(spark):
    rows = [event(str(i), identity=f"v{i % 3}" if i % 4 else None, device=["d1", "d2"][i % 2]) for i in range(40)]
    df = events_df(spark, rows).withColumn("ecid", F.expr("get(identityMap['ECID'], 0).id")).repartition(5)
    two_stage = {r.device: (r.unique_users, r.total_events)
                 for r in count_unique_users(df.withColumn("device", F.col("device.type")), ["device"]).collect()}
    direct = {r.device: (r.u, r.n) for r in df.groupBy(F.col("device.type").alias("device")).agg(
        F.count_distinct("ecid").alias("u"), F.count(F.lit(1)).alias("n")).collect()}
    assert two_stage == direct
    assert sum(r.total_events for r in count_events(df, ["eventType"]).collect()) == 40
    assert sum(r.k for r in count_non_null(df, ["eventType"], "ecid", "k").collect()) == 30


def test_filters_and_last_seen(spark):
    rows = [registration("r", "2024-01-30 00:00:00"), event("e", "2023-11-01 00:00:00", acp_year=2023),
            event("late", "2023-12-31 23:00:00", acp_year=2024)]
    df = events_df(spark, rows)
    assert filter_event_kind(df, "web.formFilledOut", "user_registration").count() == 1
    assert filter_year_partition(df, "2024-01-31").count() == 2
    assert filter_year_partition(df, "2024-01-31", days=90).count() == 3
    seen = last_seen(df.withColumn("ecid", F.expr("get(identityMap['ECID'], 0).id")))
    assert filter_inactive(seen, 60, "2024-01-31").count() == 0


def test_join_identity_extracts_key_and_multiplies_links(spark):
    links = spark.createDataFrame([("v1", "c1"), ("v1", "c2")], "ecid string, crmid string")
    df = events_df(spark, [event("1", identity="v1"), event("2", identity="v2")])
    assert join_identity(links, df).count() == 2


def test_sort_and_limit(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (3, "b"), (2, "z")], "n int, k string")
    assert [(r.n, r.k) for r in sort_desc(df, "n", "k").collect()] == [(3, "b"), (3, "c"), (2, "z"), (1, "a")]
    assert [r.k for r in limit_rows(df, 2, ["k"]).collect()] == ["a", "b"]
    assert limit_rows(df, 10).count() == 4
