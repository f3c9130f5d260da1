"""Daily, weekly and monthly distinct visitors for a range of report dates.

Exact form: each visitor's active dates are reduced to one row per (visitor, date); a
visitor active on date ``a`` and next on ``n`` counts for report dates
``a .. min(a + span - 1, n - 1)`` - disjoint intervals, so every visitor counts once per
report date.  Interval ends become +1/-1 deltas, summed per date and accumulated with a
running sum over the (at most a few hundred) report dates.  No row is exploded per
report date and no per-visitor set is collected.

Sketch form: one HyperLogLog sketch per date, unioned over each report date's span.
The state is one sketch per date, whatever the number of visitors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPANS = {"dau": 1, "wau": 7, "mau": 30}


def report_dates(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive (``activity_date``)."""
    n = (last - first).days + 1
    return spark.range(max(n, 0)).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("activity_date"))


def rolling_distinct(
    active: DataFrame,
    first: dt.date,
    last: dt.date,
    spans: dict[str, int] = SPANS,
) -> DataFrame:
    """Exact distinct counts per report date; ``active`` has ``visitor`` and ``activity_date``."""
    spark = active.sparkSession
    days = active.select("visitor", "activity_date").distinct()
    w = Window.partitionBy("visitor").orderBy("activity_date")
    nxt = days.withColumn("next_date", F.lead("activity_date").over(w))
    step = lambda name, day, delta: F.struct(F.lit(name).alias("span"), day.alias("d"), F.lit(delta).alias("delta"))
    steps = []
    for name, span in spans.items():
        hi = F.date_add(F.col("activity_date"), span - 1)
        hi = F.least(hi, F.coalesce(F.date_sub(F.col("next_date"), 1), hi), F.lit(last))
        lo = F.greatest(F.col("activity_date"), F.lit(first))
        steps += [F.when(lo <= hi, step(name, day, delta)) for day, delta in ((lo, 1), (F.date_add(hi, 1), -1))]
    deltas = nxt.select(F.inline(F.array_compact(F.array(*steps))))
    # A zero delta on every report date gives each date its own running-total row.
    cal = report_dates(spark, first, last)
    alld = deltas.unionByName(cal.select(F.inline(F.array(*(step(name, F.col("activity_date"), 0) for name in spans)))))
    per_date = alld.groupBy("span", "d").agg(F.sum("delta").alias("delta"))
    running = per_date.withColumn(
        "n", F.sum("delta").over(Window.partitionBy("span").orderBy("d").rowsBetween(Window.unboundedPreceding, 0))
    ).where(F.col("d").between(F.lit(first), F.lit(last)))
    out = running.groupBy(F.col("d").alias("activity_date")).agg(
        *[F.max(F.when(F.col("span") == name, F.col("n"))).alias(name) for name in spans]
    )
    return out.select(
        "activity_date", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in spans]
    )


def rolling_distinct_sketch(
    active: DataFrame,
    first: dt.date,
    last: dt.date,
    spans: dict[str, int] = SPANS,
    lg_config_k: int = 14,
) -> DataFrame:
    """Approximate distinct counts per report date from one HyperLogLog sketch per date.

    Each day's sketch is sent to the report dates whose span covers it (at most the
    longest span of them) and unioned there; no join is needed.
    """
    spark = active.sparkSession
    daily = active.groupBy("activity_date").agg(F.hll_sketch_agg("visitor", lg_config_k).alias("sketch"))
    out = report_dates(spark, first, last)
    for name, span in spans.items():
        covered = daily.select(
            F.explode(F.sequence(F.col("activity_date"), F.date_add(F.col("activity_date"), span - 1))).alias("d"),
            "sketch",
        ).where(F.col("d").between(F.lit(first), F.lit(last)))
        est = covered.groupBy(F.col("d").alias("activity_date")).agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(name)
        )
        out = out.join(est, "activity_date", "left")
    return out.select(
        "activity_date", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in spans]
    )
