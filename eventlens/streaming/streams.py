"""Streaming versions of the ingestion, live reports and query audit.

Every job reads arriving Parquet files with a declared schema and writes through a sink
that Spark makes exactly-once with the query's checkpoint:

* Stateless or de-duplicating jobs append through the file sink, whose commit log
  makes a restarted batch replace rather than repeat its output.
* Jobs that upsert use ``foreachBatch`` and write each micro-batch into partitions
  named by its batch id with dynamic partition overwrite, so a replayed batch
  rewrites the same partitions.

De-duplication and per-visitor state have no watermark because rows may arrive however
late; their state is one small key per distinct row, finding or visitor.  Use the
RocksDB state store provider for large state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.functions import rules
from eventlens.functions.clock import utc_date
from eventlens.functions.identity import ecid
from eventlens.operators.latest import latest_struct
from eventlens.plans.common import registration_columns, registrations
from eventlens.plans.ingest import EVENT_COLUMNS, event_validity
from eventlens.sources import table_path
from eventlens.sources.keyed import read_keyed, replace_rows, upsert
from eventlens.sources.storage import read_written, write_partitions


def read_stream(spark: SparkSession, source_dir: str, table: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` (optionally only those matching ``glob``)."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_table_stream(spark: SparkSession, base_dir: str, table: str, **options) -> DataFrame:
    """Stream a named input table: its folder, or its single file within ``base_dir``."""
    path = table_path(base_dir, table)
    if "://" in path or os.path.isdir(path):
        return read_stream(spark, path, table, **options)
    return read_stream(spark, os.path.dirname(path), table, glob=os.path.basename(path), **options)


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query to process every available file."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def row_fingerprint(events: DataFrame):
    """SHA-256 of every column of an event (timestamps in microseconds, map entries in order)."""
    cols = []
    for c in EVENT_COLUMNS:
        if c == "timestamp":
            cols.append(F.unix_micros(F.col(c)).alias(c))
        elif c == "identityMap":
            cols.append(F.map_entries(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def event_ingest_stream(
    spark: SparkSession, events: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
    *, available_now: bool = True,
):
    """Append arriving valid events to the year-partitioned table, once per distinct row.

    Exact repeats are dropped however late they arrive (state: one fingerprint per
    distinct row); rows without id or time go to the quarantine table with a reason.
    Returns the two started queries.
    """
    checked = event_validity(events)
    valid = (
        checked.where(F.col("reason").isNull())
        .select(*EVENT_COLUMNS)
        .withColumn("_fp", row_fingerprint(events))
        .dropDuplicates(["_id", "_fp"])
        .drop("_fp")
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    q1 = (
        valid.writeStream.format("parquet").partitionBy("_acp_year")
        .option("checkpointLocation", f"{checkpoint}/table").trigger(**trigger).start(table_path)
    )
    q2 = (
        checked.where(F.col("reason").isNotNull()).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger).start(quarantine_path)
    )
    return q1, q2


def registration_attribution_stream(
    spark: SparkSession, events: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = True
):
    """Append every arriving registration with its UTM fields and acquisition channel."""
    regs = registrations(events).select(*registration_columns(with_place=False))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        regs.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(**trigger).start(table_path)
    )


def query_log_audit_stream(
    spark: SparkSession, query_log: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = True
):
    """Append each (query_id, rule) finding once, however often the query is logged."""
    found = (
        query_log.select("query_id", F.explode(rules.audit_findings(F.col("sql_text"))).alias("rule"))
        .withColumn("severity", rules.severity(F.col("rule")))
        .dropDuplicates(["query_id", "rule"])
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        found.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(**trigger).start(table_path)
    )


DAU_KEYS = ["event_date", "device_type", "channel"]


def daily_active_users_stream(
    spark: SparkSession, events: DataFrame, root: str, checkpoint: str, *, files_per_day: int = 4,
    available_now: bool = True,
):
    """Keep daily active visitors and events per day, device type and channel up to date.

    Each micro-batch writes its (day, device, channel, visitor) event counts into
    ``root/partials`` under its batch id, then rebuilds the result rows of the days it
    touched from all partials of those days - reading only those days' folders - into
    ``root/daily`` (partitioned by day).
    Distinct visitors are therefore exact and never summed across updates.
    """
    rows = events.select(
        utc_date(F.col("timestamp")).alias("event_date"),
        F.col("device.type").alias("device_type"),
        F.col("channel.typeAtSource").alias("channel"),
        ecid().alias("ecid"),
    ).where(F.col("ecid").isNotNull() & F.col("event_date").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(*DAU_KEYS, "ecid").agg(F.count(F.lit(1)).alias("n")).withColumn(
            "batch", F.lit(batch_id)
        ).persist()
        try:
            # A day's rows meet in a few files, however many tasks the batch has.
            part = F.pmod(F.xxhash64("ecid"), F.lit(files_per_day))
            write_partitions(partial.repartition("event_date", part), f"{root}/partials", ["event_date", "batch"])
            # Only the days this batch touched are listed and read (a handful of dates).
            touched = [r.event_date for r in partial.select("event_date").distinct().collect()]
        finally:
            partial.unpersist()
        if not touched:
            return
        days = (
            spark.read.option("basePath", f"{root}/partials")
            .parquet(*[f"{root}/partials/event_date={d.isoformat()}" for d in touched])
        )
        per_visitor = days.groupBy(*DAU_KEYS, "ecid").agg(F.sum("n").alias("n"))
        result = per_visitor.groupBy(*DAU_KEYS).agg(
            F.count(F.lit(1)).alias("unique_users"), F.sum("n").cast("bigint").alias("total_events")
        )
        write_partitions(result.repartition("event_date"), f"{root}/daily", ["event_date"])

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    schema = "event_date date, device_type string, channel string, unique_users long, total_events long"
    return read_written(spark, f"{root}/daily", schema).select(*DAU_KEYS, "unique_users", "total_events")


def visitor_last_seen_stream(
    spark: SparkSession, events: DataFrame, root: str, checkpoint: str, *, buckets: int = 16,
    available_now: bool = True,
):
    """Maintain per-visitor last activity and last known page and channel.

    A streaming aggregation keeps one state row per visitor, ordered by event time, so a late
    row never overrides a later one.  Every micro-batch emits the visitors it changed and
    upserts them into the table at ``root``, which always holds one row per visitor.  Only the
    buckets of changed visitors are rewritten, and a stop midway leaves the table as it was
    before the batch, which is then run again.
    """
    rows = events.select(
        ecid().alias("ecid"), "timestamp", "_id",
        F.col("web.webPageDetails.name").alias("page"), F.col("channel.typeAtSource").alias("chan"),
    ).where(F.col("ecid").isNotNull() & F.col("timestamp").isNotNull())
    state = rows.groupBy("ecid").agg(
        F.max("timestamp").alias("last_event_ts"),
        F.count(F.lit(1)).alias("events"),
        F.max(latest_struct(F.col("page"))).getField("v").alias("last_page"),
        F.max(latest_struct(F.col("chan"))).getField("v").alias("last_channel"),
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        state.writeStream.outputMode("update").foreachBatch(lambda batch, _: upsert(batch, root, ["ecid"], replace_rows(["ecid"]), buckets))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def read_visitor_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Current per-visitor table."""
    return read_keyed(spark, root, "ecid string, last_event_ts timestamp, events long, last_page string, last_channel string")


DAILY_ACTIVE_USERS_STREAM_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, device."type" AS device_type,
         channel.typeAtSource AS channel, identityMap['ECID'][1].id AS ecid
  FROM experience_events WHERE "timestamp" IS NOT NULL
)
SELECT event_date, device_type, channel, COUNT(DISTINCT ecid) AS unique_users, COUNT(*) AS total_events
FROM r WHERE ecid IS NOT NULL GROUP BY ALL
"""

VISITOR_LAST_SEEN_STREAM_SQL = """
WITH r AS (
  SELECT identityMap['ECID'][1].id AS ecid, "timestamp" AS ts, _id, web.webPageDetails."name" AS page,
         channel.typeAtSource AS chan
  FROM experience_events WHERE "timestamp" IS NOT NULL
)
SELECT ecid, MAX(ts) AS last_event_ts, COUNT(*) AS events,
       arg_max(page, (ts, _id, page)) FILTER (WHERE page IS NOT NULL) AS last_page,
       arg_max(chan, (ts, _id, chan)) FILTER (WHERE chan IS NOT NULL) AS last_channel
FROM r WHERE ecid IS NOT NULL GROUP BY ecid
"""
