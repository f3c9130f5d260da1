"""Approximate reports against exact ones, the churn model's held-out quality, merges
and reruns of the table jobs, and streaming restarts."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.functions.identity import ecid
from eventlens.plans import activity, audit, churn, ingest, propensity
from eventlens.sources import read_events, read_query_log, table_path
from eventlens.sources.storage import job_dir
from eventlens.streaming import streams
from tests.compare import multiset_diff, rows_of

AS_OF = "2024-01-31 00:00:00"


def _within(reported, exact):
    return abs(reported - exact) <= max(1, 0.05 * exact)


def test_daily_active_users_approx_within_bounds(spark, sf001):
    ev = read_events(spark, sf001)
    exact = {(r.event_date, r.device_type, r.channel): r for r in activity.daily_active_users(ev).collect()}
    approx = {(r.event_date, r.device_type, r.channel): r for r in activity.daily_active_users_approx(ev).collect()}
    assert approx.keys() == exact.keys()
    assert all(approx[k].total_events == exact[k].total_events for k in exact)
    ok = sum(_within(approx[k].unique_users, exact[k].unique_users) for k in exact)
    assert ok >= 0.99 * len(exact)


def test_rolling_active_users_approx_within_bounds(spark, sf001):
    ev = read_events(spark, sf001)
    exact = {r.activity_date: r for r in activity.rolling_active_users(ev).collect()}
    approx = {r.activity_date: r for r in activity.rolling_active_users_approx(ev).collect()}
    assert approx.keys() == exact.keys() and len(exact) == 30
    values = [(getattr(approx[d], c), getattr(exact[d], c)) for d in exact for c in ("dau", "wau", "mau")]
    assert sum(_within(a, e) for a, e in values) >= 0.99 * len(values)
    assert all(a == 0 for a, e in values if e == 0)


def test_scan_cost_percentiles_lie_in_rank_band(spark, sf001):
    log = read_query_log(spark, sf001)
    out = audit.scan_cost_by_partition_filter(log).collect()
    durations = {}
    q = (
        log.where((F.col("state") == "SUCCESS") & F.col("duration_ms").isNotNull())
        .select("query_id", "sandbox", "duration_ms",
                F.coalesce(F.col("sql_text").rlike(r"(?iu)FROM\s+experience_events"), F.lit(False)).alias("scan"),
                F.coalesce(F.col("sql_text").rlike(r"(?iu)_acp_year"), F.lit(False)).alias("pruned"))
        .distinct().where("scan").collect()
    )
    for r in q:
        durations.setdefault((r.sandbox, r.pruned), []).append(r.duration_ms)
    assert {(r.sandbox, r.pruned) for r in out} == set(durations)
    for r in out:
        xs = sorted(durations[(r.sandbox, r.pruned)])
        assert r.queries == len(xs)
        assert abs(r.avg_ms - sum(xs) / len(xs)) < 1e-6
        for qv, val in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            lo = xs[max(0, int((qv - 0.01) * len(xs)) - 1)]
            hi = xs[min(len(xs) - 1, int((qv + 0.01) * len(xs)) + 1)]
            assert lo <= val <= hi


def test_churn_propensity_held_out_quality(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = read_events(spark, sf001)
    out = job_dir(spark, "test-propensity")
    scores = propensity.churn_propensity(ev, f"{out}/model", f"{out}/scores")
    labels = churn.churn_training_set(ev, propensity.SCORE_CUTOFF).select("ecid", "returned")
    joined = scores.join(labels, "ecid")
    assert joined.count() == scores.count() == labels.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="return_probability", labelCol="label").evaluate(
        joined.withColumn("label", F.col("returned").cast("double"))
    )
    stats = joined.agg(F.avg("return_probability").alias("p"), F.avg("returned").alias("r"),
                       F.min("return_probability").alias("lo"), F.max("return_probability").alias("hi")).first()
    assert auc >= 0.72
    assert abs(stats.p - stats.r) <= 0.10
    assert 0.0 <= stats.lo <= stats.hi <= 1.0


def test_query_log_merge_is_order_independent_and_idempotent(spark, sf001):
    log = read_query_log(spark, sf001)
    # Two overlapping exports, split by submission time.
    cut = log.agg(F.expr("percentile_approx(unix_micros(submitted_at), 0.6)")).first()[0]
    early = log.where(F.unix_micros("submitted_at") <= cut)
    late = log.where(F.unix_micros("submitted_at") >= cut - 86_400_000_000 * 20)
    a, b = job_dir(spark, "test-qlog-a"), job_dir(spark, "test-qlog-b")
    ingest.query_log_ingest(spark, early, a)
    ingest.query_log_ingest(spark, late, a)
    ingest.query_log_ingest(spark, late, a)
    ingest.query_log_ingest(spark, late, b)
    ingest.query_log_ingest(spark, early, b)
    ta, tb = rows_of(ingest.read_query_log_table(spark, a).collect()), rows_of(ingest.read_query_log_table(spark, b).collect())
    assert multiset_diff(ta, tb) == ([], [])
    assert len(ta) == log.select("query_id").distinct().count()


def test_a_logged_query_without_a_time_is_kept_once(spark, sf0001):
    log = read_query_log(spark, sf0001).limit(20)
    log = log.withColumn("submitted_at", F.when(F.col("state") != "SUCCESS", F.col("submitted_at")))
    path = job_dir(spark, "test-qlog-null")
    for part in (log.limit(5), log, log):
        ingest.query_log_ingest(spark, part, path)
    assert ingest.read_query_log_table(spark, path).count() == log.select("query_id").distinct().count()


def test_streams_without_a_row_give_empty_tables(spark, sf0001):
    empty = job_dir(spark, "test-empty")
    read_events(spark, sf0001).where("false").write.parquet(f"{empty}/experience_events")
    for job in (jobs.event_ingest_stream, jobs.daily_active_users_stream, jobs.visitor_last_seen_stream, jobs.registration_attribution_stream):
        assert job(spark, empty).count() == 0


@pytest.mark.parametrize("waiting", [1, 2, 64])
def test_activity_merge_counts_each_batch_once(spark, sf0001, waiting):
    ev = read_events(spark, sf0001)
    root = job_dir(spark, "test-merge")
    assert ingest.read_activity_table(spark, root).count() == 0
    # The second batch brings late rows of the first one's days; the third is empty.
    late = F.pmod(F.xxhash64("_id"), F.lit(3)) == 0
    batches = [ev.where(~late), ev.where(late), ev.where("false")]
    for i in (0, 1, 1, 2, 0, 1, 0):
        ingest.merge_activity_batch(batches[i], f"batch {i}", root, waiting=waiting)
    merged = rows_of(ingest.read_activity_table(spark, root).collect())
    assert multiset_diff(merged, rows_of(activity.visitor_last_activity(ev, "2100-01-01").collect())) == ([], [])


def test_a_batch_of_activity_writes_only_its_own_visitors(spark, sf0001):
    ev, root = read_events(spark, sf0001), job_dir(spark, "test-merge-small")
    written = lambda: sum(pq.read_metadata(f).num_rows for f in Path(root.removeprefix("file:")).rglob("*.parquet"))
    ingest.merge_activity_batch(ev, "all", root)
    before = written()
    ingest.merge_activity_batch(ev.where(ecid().isNotNull() & F.col("timestamp").isNotNull()).limit(1), "one", root)
    assert before > 50 and written() == before + 1


def test_activity_merge_sums_up_before_its_shuffle(spark, sf0001, capsys):
    activity.fold_visitor_activity(activity.visitor_activity_rows(read_events(spark, sf0001))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "partial_sum" in plan.split("Exchange")[1]


def _copy_in_parts(src_file, folder, parts):
    """Split one Parquet table into ``parts`` files, to arrive one after another."""
    import pyarrow.parquet as pq

    table = pq.read_table(src_file)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i}.parquet")
        paths.append((path, table.slice(lo, hi - lo)))
    return paths


def test_streams_survive_restart_without_loss_or_doubling(spark, sf0001):
    import pyarrow.parquet as pq

    incoming = tempfile.mkdtemp(prefix="eventlens-arrivals-")
    parts = _copy_in_parts(table_path(sf0001, "experience_events"), incoming, 3)
    out = job_dir(spark, "test-stream")
    pq.write_table(parts[0][1], parts[0][0])

    def run_all():
        src = streams.read_stream(spark, incoming, "experience_events", max_files_per_trigger=1)
        qs = list(streams.event_ingest_stream(spark, src, f"{out}/events", f"{out}/quarantine", f"{out}/ck-ingest"))
        qs.append(streams.daily_active_users_stream(spark, src, f"{out}/dau", f"{out}/ck-dau"))
        qs.append(streams.visitor_last_seen_stream(spark, src, f"{out}/seen", f"{out}/ck-seen"))
        qs.append(streams.registration_attribution_stream(spark, src, f"{out}/reg", f"{out}/ck-reg"))
        for q in qs:
            streams.run_to_completion(q)

    run_all()
    for path, table in parts[1:]:
        pq.write_table(table, path)
    run_all()
    run_all()
    full = read_events(spark, sf0001)
    ingested = spark.read.parquet(f"{out}/events")
    assert ingested.count() == ingest.distinct_events(
        ingest.event_validity(full).where("reason IS NULL").select(*ingest.EVENT_COLUMNS)
    ).count()
    dau = rows_of(streams.read_daily_active_users(spark, f"{out}/dau").collect())
    exact = activity.daily_active_users(full.where(F.col("timestamp").isNotNull()), "1970-01-02", days=1)
    assert multiset_diff(dau, rows_of(exact.collect())) == ([], [])
    seen = streams.read_visitor_last_seen(spark, f"{out}/seen")
    assert seen.count() == seen.select("ecid").distinct().count()
    assert len(seen.inputFiles()) <= 16
    assert seen.agg(F.sum("events")).first()[0] == full.where(
        F.col("timestamp").isNotNull() & ecid().isNotNull()
    ).count()
    from eventlens.plans.common import registrations
    assert spark.read.parquet(f"{out}/reg").count() == registrations(full).count()
