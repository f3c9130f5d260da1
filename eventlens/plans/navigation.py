"""How visitors move through the site: the paths that many follow, and the pages these lead to.

One automated visitor can own a large share of all views.  Views are therefore put in order
within each visitor's hours, and across hours only by what stands first and last in each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.identity import ecid
from eventlens.sources.storage import ensure_checkpoint_dir, job_dir, read_written

HOUR = 3_600_000_000


def _views(events: DataFrame) -> DataFrame:
    """Distinct ``ecid``, ``timestamp`` and ``page``, all known, with the ``hour`` they fall in."""
    ensure_checkpoint_dir(events.sparkSession)
    views = events.select(ecid().alias("ecid"), "timestamp", F.col("web.webPageDetails.name").alias("page")).dropna().distinct()
    return views.withColumn("hour", F.floor(F.unix_micros("timestamp") / F.lit(HOUR)))


def _next_views(ends: DataFrame, views: DataFrame, hours: DataFrame) -> DataFrame:
    """When each further page is first seen after the end of each visitor's paths."""
    ends = ends.withColumnRenamed("timestamp", "after").withColumn("end_hour", F.floor(F.unix_micros("after") / F.lit(HOUR)))
    same_hour = ends.join(views.withColumnRenamed("hour", "end_hour"), ["ecid", "end_hour"]).where("timestamp > after")
    # Many paths end in the same hour: what comes after that hour is looked up once for all of them.
    later = ends.select("ecid", "end_hour").distinct().join(hours, "ecid").where("hour > end_hour")
    later = ends.join(later.groupBy("ecid", "end_hour", "page").agg(F.min("timestamp").alias("timestamp")), ["ecid", "end_hour"])
    found = ["ecid", "parent", "page", "timestamp"]
    return same_hour.select(found).unionByName(later.select(found)).groupBy("ecid", "parent", "page").agg(F.min("timestamp").alias("timestamp"))


def _longer_paths(pages: list[str], rounds: list[tuple[np.ndarray, np.ndarray]], room: int = 4_000_000) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the visitors who follow a path of the last round and then one more page.

    Each round's paths are given by sorted keys, ``parent * len(pages) + page``, and their ids.
    Batches hold each visitor's views in order of time.  About ``room`` numbers are in memory at once.
    """
    size = max(1, room // len(pages))

    def count(seen: pa.ListArray) -> Iterator[pa.RecordBatch]:
        views = seen.flatten()
        page = pc.index_in(views.field("page"), value_set=pa.array(pages)).to_numpy(zero_copy_only=False)
        known = ~np.isnan(page)
        page, time = page[known].astype(int), views.field("time").to_numpy()[known]
        visitor = np.repeat(np.arange(len(seen)), seen.value_lengths().to_numpy())[known]
        views, end = np.arange(len(page)), len(page)
        starts = np.flatnonzero(np.diff(visitor, prepend=-1) | np.diff(time, prepend=-1))
        after = np.append(starts, end)[np.searchsorted(starts, views, "right")]
        # The first place of each page from any view on; the one past the end belongs to nobody.
        first = np.full((end + 1, len(pages)), end)
        first[views, page] = views
        first = np.minimum.accumulate(first[::-1])[::-1]
        visitor = np.append(visitor, -1)

        def follow(depth: int, who: np.ndarray, path: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(who), size):
                found = first[place[i:i + size]]
                row, step = np.nonzero(visitor[found] == who[i:i + size, None])
                key = path[i:i + size][row] * len(pages) + step
                if depth == len(rounds):
                    key, visitors = np.unique(key, return_counts=True)
                    parent, step = np.divmod(key, len(pages))
                    yield pa.RecordBatch.from_arrays([pa.array(parent), pa.array(pages).take(pa.array(step)), pa.array(visitors)], ["parent", "page", "visitors"])
                    continue
                keys, ids = rounds[depth]
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                kept = keys[at] == key
                row, step, at = row[kept], step[kept], at[kept]
                yield from follow(depth + 1, who[i:i + size][row], ids[at], after[found[row, step]])

        who, place = np.unique(visitor[:-1], return_index=True)
        yield from follow(0, who, np.zeros(len(who), int), place)

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch.column("seen")
            blocks = np.cumsum(seen.value_lengths().to_numpy()) // size
            cuts = [*np.flatnonzero(np.diff(blocks, prepend=-1)), len(seen)]
            for i, j in zip(cuts, cuts[1:]):
                yield from count(seen.slice(i, j - i))

    return count_all


def frequent_page_paths(events: DataFrame, min_visitors: int = 10, one_in: int = 50, long_history: int = 2000) -> DataFrame:
    """Page sequences that at least ``min_visitors`` and one in ``one_in`` visitors follow.

    A visitor follows a path by seeing its pages in that order, at rising times; others may lie
    between.  Paths grow by one page a round, and only frequent ones grow, so none is missed.
    Each visitor's views are kept as one row, from which every round finds the paths anew: there
    are far more paths of single visitors than views.  Visitors with more than ``long_history``
    views are few; theirs stay rows of their own, and the ends of their paths are joined with them.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    views = events.select(ecid().alias("ecid"), "timestamp", F.col("web.webPageDetails.name").alias("page")).dropna()
    busy = views.groupBy("ecid").count().where(F.col("count") > long_history).select("ecid").checkpoint()
    root = job_dir(spark, "page-paths")
    view = F.struct(F.unix_micros("timestamp").alias("time"), "page")
    views.join(F.broadcast(busy), "ecid", "left_anti").groupBy("ecid").agg(F.sort_array(F.collect_list(view)).alias("seen")).select("seen").write.parquet(root)
    seen = read_written(spark, root, "seen array<struct<time: long, page: string>>")
    everyone = seen.count() + busy.count()
    least = max(min_visitors, -(-everyone // one_in))

    views = _views(events.join(F.broadcast(busy), ecid() == busy["ecid"], "left_semi")).checkpoint()
    hours = views.groupBy("ecid", "page", "hour").agg(F.min("timestamp").alias("timestamp"))
    reached = hours.groupBy("ecid", "page").agg(F.lit(0).cast("long").alias("parent"), F.min("timestamp").alias("timestamp")).checkpoint()
    counts = seen.select(F.explode(F.array_distinct("seen.page")).alias("page")).groupBy("page").agg(F.count(F.lit(1)).alias("visitors"))
    counts = counts.select(F.lit(0).cast("long").alias("parent"), "page", "visitors")
    paths = spark.createDataFrame([(0, [])], "parent long, path array<string>")
    results, rounds, pages = [], [], None
    while True:
        counts = counts.unionByName(reached.groupBy("parent", "page").agg(F.count(F.lit(1)).alias("visitors")))
        frequent = counts.groupBy("parent", "page").agg(F.sum("visitors").alias("visitors")).where(F.col("visitors") >= least)
        frequent = frequent.join(paths, "parent").withColumn("path", F.concat("path", F.array("page"))).withColumn("id", F.monotonically_increasing_id()).checkpoint()
        results.append(frequent.select("path", "visitors"))
        found = frequent.select("parent", "page", "id").collect()
        if not found:
            break
        pages = pages or sorted(r.page for r in found)
        number = {page: i for i, page in enumerate(pages)}
        keys, ids = np.array(sorted((r.parent * len(pages) + number[r.page], r.id) for r in found)).T
        rounds.append((keys, ids))
        paths = frequent.select(F.col("id").alias("parent"), "path")
        ends = reached.join(frequent.select("parent", "page", "id"), ["parent", "page"]).select("ecid", F.col("id").alias("parent"), "timestamp")
        reached = _next_views(ends, views, hours).checkpoint()
        counts = seen.mapInArrow(_longer_paths(pages, list(rounds)), "parent long, page string, visitors long")
    return reduce(DataFrame.unionByName, results).where("size(path) > 1").withColumn("share", F.col("visitors") / F.lit(everyone))


def page_moves(views: DataFrame, gap_minutes: int) -> DataFrame:
    """``page``, ``next_page`` and ``weight``, the visitors who went from one straight to the other."""
    view = F.struct("timestamp", "page")
    within = views.select("ecid", view.alias("view"), F.lead(view).over(Window.partitionBy("ecid", "hour").orderBy("timestamp", "page")).alias("next"))
    hours = views.groupBy("ecid", "hour").agg(F.min(view).alias("first"), F.max(view).alias("view"))
    between = hours.select("ecid", "view", F.lead("first").over(Window.partitionBy("ecid").orderBy("hour")).alias("next"))
    gap = F.unix_micros("next.timestamp") - F.unix_micros("view.timestamp")
    moves = within.unionByName(between).where((gap <= gap_minutes * 60_000_000) & (F.col("view.page") != F.col("next.page")))
    return (
        moves.select("ecid", F.col("view.page").alias("page"), F.col("next.page").alias("next_page")).distinct()
        .groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("weight"))
    )


def page_importance(events: DataFrame, gap_minutes: int = 30, follow: float = 0.85, precision: float = 1e-12) -> DataFrame:
    """Pages by the share of an endless walk along the visitors' moves that is spent on them.

    At each step the walk follows a move with chance ``follow``, by the number of visitors who
    made it, and otherwise, or where no move leads on, goes to any page.  Importance is passed
    along the moves, all pages at once, until less than ``precision`` of it changes.
    """
    views = _views(events).checkpoint()
    moves = page_moves(views, gap_minutes)
    leaving = moves.groupBy("page").agg(F.sum("weight").alias("leaving"))
    moves = moves.join(leaving, "page").select("page", "next_page", (follow * F.col("weight") / F.col("leaving")).alias("passed")).checkpoint()
    visitors = views.select("page", "ecid").distinct().groupBy("page").agg(F.count(F.lit(1)).alias("visitors"))
    pages = visitors.withColumn("received", F.lit(0.0)).checkpoint()
    count = max(1, pages.count())
    anywhere, changed = 1 / count, 1.0
    while changed > precision:
        received = (
            moves.join(pages.select("page", (F.col("received") + anywhere).alias("importance")), "page")
            .groupBy(F.col("next_page").alias("page")).agg(F.sum(F.col("importance") * F.col("passed")).alias("now"))
        )
        pages = pages.join(received, "page", "left").select(
            "page", "visitors", F.coalesce("now", F.lit(0.0)).alias("received"), F.col("received").alias("before")
        ).checkpoint()
        total, changed = pages.agg(F.coalesce(F.sum("received"), F.lit(0.0)), F.coalesce(F.sum(F.abs(F.col("received") - F.col("before"))), F.lit(0.0))).first()
        anywhere = (1 - total) / count
    return pages.select("page", "visitors", (F.col("received") + anywhere).alias("importance")).orderBy(F.desc("importance"), "page")
