"""Run-time percentiles from stored summaries lie between the exact ones around their rank."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from eventlens import jobs
from eventlens.sources import read_query_log


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_of_ranges(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    runs = defaultdict(list)
    for r in read_query_log(spark, base).select("query_id", "sandbox", "submitted_at", "duration_ms").distinct().collect():
        age = (dt.date(2024, 1, 31) - r.submitted_at.date()).days if r.submitted_at else 0
        for days in (7, 30, 90):
            if r.duration_ms is not None and 0 < age <= days:
                runs[r.sandbox, days].append(r.duration_ms)
    rows = jobs.query_time_sketches(spark, base).collect()
    assert {(r.sandbox, r.days): r.queries for r in rows} == {k: len(v) for k, v in runs.items()}
    for r in rows:
        times = sorted(runs[r.sandbox, r.days])
        at = lambda q: times[min(len(times), max(1, math.ceil(q * len(times)))) - 1]
        assert at(0.48) <= r.p50_ms <= at(0.52) and at(0.93) <= r.p95_ms <= at(0.97)
