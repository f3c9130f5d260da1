"""Table jobs: load raw files into tables, merge exports by key, and maintain the
per-visitor activity table with daily batches.

Each job writes with Spark's file commit protocol, so a job that stops part-way leaves
no partial output behind, and each is written to be rerun safely:

* ``event_ingest`` and ``profile_snapshot_ingest`` overwrite their tables.
* ``query_log_ingest`` appends only query ids the table lacks; of the table, which is
  partitioned by month of submission, it reads only the months an export touches.
* ``merge_activity_batches`` replaces what the same batch has counted before.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.functions import clock
from eventlens.functions.clock import utc_date
from eventlens.plans.activity import fold_visitor_activity, visitor_activity_rows
from eventlens.sources.keyed import add_batch, read_added, read_keyed, upsert, write_batch
from eventlens.sources.storage import read_written

EVENT_COLUMNS = [f.name for f in schemas.EXPERIENCE_EVENTS.fields]


def write_table(df: DataFrame, path: str, *, partition_by=(), mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def event_validity(events: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a valid row, else ``missing_id`` or ``missing_timestamp``."""
    reason = (
        F.when(F.col("_id").isNull() | (F.col("_id") == ""), F.lit("missing_id"))
        .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
    )
    return events.withColumn("reason", reason)


def distinct_events(events: DataFrame, *, cluster: bool = False) -> DataFrame:
    """One row per distinct event row (all columns equal, NULLs equal, map entries in order).

    With ``cluster`` the rows are first range-partitioned by (year, time, id): copies of
    a row share those values and land in one partition, so the de-duplication needs no
    second shuffle, every task holds a balanced, contiguous slice of time, and the
    written files are ordered by time (tight row-group statistics for time filters).
    """
    # The map is keyed by its entry list and rebuilt afterwards, so the aggregate holds
    # grouping keys only and runs as a hash aggregate.
    keyed = events.withColumn("_entries", F.map_entries("identityMap")).drop("identityMap")
    if cluster:
        keyed = keyed.repartitionByRange("_acp_year", "timestamp", "_id")
    deduped = keyed.distinct().withColumn("identityMap", F.map_from_entries("_entries")).select(*events.columns)
    if cluster:
        deduped = deduped.sortWithinPartitions("_acp_year", "timestamp", "_id")
    return deduped


def event_ingest(spark: SparkSession, source: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Load raw event files into a year-partitioned table with the declared schema.

    Exact repeats are kept once; rows sharing an id but differing anywhere are all kept.
    Rows without id or time go to the quarantine table with a reason.  Both tables are
    overwritten, so a rerun after a stop leaves no row missing or doubled.  Returns the
    written table.
    """
    raw = event_validity(spark.read.schema(schemas.EXPERIENCE_EVENTS).parquet(source))
    valid = distinct_events(raw.where(F.col("reason").isNull()).select(*EVENT_COLUMNS), cluster=True)
    write_table(valid, table_path, partition_by=["_acp_year"])
    write_table(raw.where(F.col("reason").isNotNull()), quarantine_path)
    return spark.read.schema(schemas.EXPERIENCE_EVENTS).parquet(table_path).select(*EVENT_COLUMNS)


def has_identity(identity_map) -> "F.Column":
    """True when some namespace holds a non-NULL id."""
    return F.coalesce(
        F.exists(F.map_values(identity_map), lambda arr: F.exists(arr, lambda e: e.getField("id").isNotNull())),
        F.lit(False),
    )


def profile_snapshot_ingest(spark: SparkSession, source: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Replace the profile table with a snapshot export; rows carrying no identity at all
    are written to the quarantine table instead.  Repeated rows stay (a snapshot is taken
    as exported)."""
    raw = spark.read.schema(schemas.PROFILE_SNAPSHOT).parquet(source).withColumn(
        "_kept", has_identity(F.col("identityMap"))
    )
    cols = [f.name for f in schemas.PROFILE_SNAPSHOT.fields]
    write_table(raw.where("_kept").select(*cols), table_path)
    write_table(raw.where(~F.col("_kept")).select(*cols), quarantine_path)
    return spark.read.schema(schemas.PROFILE_SNAPSHOT).parquet(table_path)


QUERY_LOG_COLUMNS = [f.name for f in schemas.QUERY_LOG.fields]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def query_log_ingest(spark: SparkSession, export: DataFrame, table_path: str) -> DataFrame:
    """Merge one query-history export into the log table keyed by ``query_id``.

    Rows sharing a query id are copies, so the merge only inserts ids the table lacks.
    Merging the same export again, or exports in another order, gives the same table.
    """
    month = F.trunc(utc_date(F.col("submitted_at")), "month")
    rows = export.select(*QUERY_LOG_COLUMNS).withColumn("submitted_month", month).dropDuplicates(["query_id"])
    if table_exists(spark, table_path):
        # An export covers few months; as literals they limit which folders of the log are read.
        months = [r[0] for r in export.select(month).distinct().collect()]
        touched = F.col("submitted_month").isin([m for m in months if m])
        if None in months:
            touched |= F.col("submitted_month").isNull()
        rows = rows.join(spark.read.parquet(table_path).where(touched).select("query_id"), "query_id", "left_anti")
    # A month's rows meet in one task, or a few if they are many, so months get few files.
    rows = rows.hint("rebalance", "submitted_month").sortWithinPartitions("submitted_month", "submitted_at")
    write_table(rows, table_path, partition_by=["submitted_month"], mode="append")
    return read_query_log_table(spark, table_path)


def read_query_log_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*QUERY_LOG_COLUMNS)


_LATEST = "struct<t: timestamp, i: string, v: string>"
ACTIVITY_ROW = (
    "ecid string, first_event_ts timestamp, last_event_ts timestamp, dates array<date>, "
    f"page_latest {_LATEST}, channel_latest {_LATEST}, device_latest {_LATEST}, counts array<struct<batch: string, events: bigint>>"
)


def _merge_activity(current: DataFrame, changed: DataFrame, batches: list[str]) -> DataFrame:
    """One row per visitor, in which ``changed`` replaces what its ``batches`` have counted before."""
    others = F.filter("counts", lambda c: ~c["batch"].isin(batches)) if batches else F.col("counts")
    return fold_visitor_activity(changed.unionByName(current.withColumn("counts", others)), "counts")


def activity_by_batch(events: DataFrame) -> DataFrame:
    """What each visitor did in each batch of events, as rows for ``merge_activity_batches``.

    ``events`` have a column ``batch``.  They are summed up ahead of the shuffle, whoever they belong to.
    """
    rows = fold_visitor_activity(visitor_activity_rows(events, ["batch"]), keys=["batch"])
    return rows.withColumn("counts", F.array(F.struct(F.col("batch").cast("string").alias("batch"), "events"))).drop("events")


def merge_activity_batches(batches: list[tuple[str, DataFrame]], root: str, *, buckets: int = 4, waiting: int = 64, ahead: int = 8) -> None:
    """Upsert batches of activity, one after the other, into the per-visitor table at ``root``.

    Each visitor's row keeps its number of events by batch, so any batch that is run again
    replaces what it counted before.  Active days are kept as dates, so late rows of an
    earlier day count that day once.  A day has few of all visitors, so its rows are put next to
    the table's and merged into them when it is read; the table itself is rewritten once for
    ``waiting`` batches.  The rows of up to ``ahead`` batches are prepared at the same time.
    """
    with ThreadPoolExecutor(ahead) as pool:
        written = pool.map(lambda batch: write_batch(batch[1].drop("batch"), root), batches)
        for (batch, changed), folder in zip(batches, written):
            if add_batch(root, batch, folder) >= waiting:
                added, names = read_added(changed.sparkSession, root, ACTIVITY_ROW)
                upsert(added, root, ["ecid"], lambda current, changed: _merge_activity(current, changed, names), buckets, names)


def merge_activity_batch(events: DataFrame, batch: str, root: str, **options) -> None:
    """Upsert one batch of events into the per-visitor activity table at ``root``."""
    merge_activity_batches([(batch, activity_by_batch(events.withColumn("batch", F.lit(batch))))], root, **options)


def read_activity_table(spark: SparkSession, root: str) -> DataFrame:
    """The activity table with one row per visitor."""
    rows = _merge_activity(read_keyed(spark, root, ACTIVITY_ROW), *read_added(spark, root, ACTIVITY_ROW))
    return rows.select(
        "ecid", "first_event_ts", "last_event_ts",
        F.aggregate("counts.events", F.lit(0).cast("long"), lambda total, n: total + n).alias("events"),
        F.size("dates").alias("active_days"), F.col("page_latest.v").alias("last_page"),
        F.col("channel_latest.v").alias("last_channel"), F.col("device_latest.v").alias("last_device"),
    )


def daily_batches(events: DataFrame, as_of, path: str) -> list[tuple[str, DataFrame]]:
    """The activity of each UTC date up to ``as_of``, oldest first (one merge batch each).

    The events are laid out by date at ``path`` once, so that a batch reads only its own day.
    Only the list of dates reaches the driver, never the rows.
    """
    rows = events.where(F.col("timestamp") <= F.lit(clock.instant(as_of))).select(
        "_id", "timestamp", "identityMap", "web", "channel", "device", utc_date(F.col("timestamp")).alias("batch")
    )
    # A day's rows meet in one task, or a few if they are many, so days get few files.
    write_table(rows.hint("rebalance", "batch"), path, partition_by=["batch"])
    rows = read_written(events.sparkSession, path, rows.schema)
    activity = activity_by_batch(rows)
    return [(r.batch.isoformat(), activity.where(F.col("batch") == F.lit(r.batch))) for r in rows.select("batch").distinct().orderBy("batch").collect()]


EVENT_INGEST_SQL = """
SELECT DISTINCT * FROM experience_events
WHERE _id IS NOT NULL AND _id <> '' AND "timestamp" IS NOT NULL
"""

PROFILE_SNAPSHOT_INGEST_SQL = """
SELECT identityMap, person, homeAddress, _repo FROM profile_snapshot_export
WHERE COALESCE(len(list_filter(flatten(map_values(identityMap)), lambda e: e.id IS NOT NULL)) > 0, FALSE)
"""

QUERY_LOG_INGEST_SQL = """
SELECT DISTINCT query_id, submitted_at, sandbox, submitted_by, client, template_id, state, duration_ms, sql_text
FROM query_log
"""
