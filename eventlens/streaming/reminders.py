"""Visitors who started to register and did not finish, kept up to date from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans.common import REGISTRATION_EVENT_NAME, registrations
from eventlens.sources.keyed import read_keyed, replace_rows, upsert

_TABLE = "ecid string, slot long, starts array<struct<started_at: timestamp, due_at: timestamp, field_errors: int>>"


def abandoned_registrations_stream(
    interactions: DataFrame, events: DataFrame, root: str, checkpoint: str, *, wait_minutes: int = 30, buckets: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a table of registrations that were started and not completed within ``wait_minutes``.

    The stream's state holds, per visitor and time slot as long as the wait, when the form was
    started, met with an error and completed.  A start needs no more than its own slot and the
    next, so rows of those two are sent to both, and a busy visitor is spread over many keys.
    Every micro-batch rewrites the slots it changed: a registration that arrives late, however
    late, takes its start out of the table again.  A start is written at once, with the time
    when its wait is over; ``read_abandoned_registrations`` shows it from then on.  That needs no
    watermark, which would drop late rows.
    """
    wait = wait_minutes * 60_000_000
    forms = interactions.where((F.col("form_name") == REGISTRATION_EVENT_NAME) & F.col("action").isin("start", "field_error"))
    steps = forms.select("ecid", F.col("occurred_at").alias("at"), "action", "interaction_id").unionByName(
        registrations(events).select("ecid", F.col("timestamp").alias("at"), F.lit("done").alias("action"), F.lit(None).cast("long").alias("interaction_id"))
    ).where("ecid is not null and at is not null")
    slot = F.floor(F.unix_micros("at") / F.lit(wait))
    slots = F.when(F.col("action") == "start", F.array(slot)).otherwise(F.array(slot - 1, slot))
    those = lambda action, value: F.collect_set(F.when(F.col("action") == action, value))
    state = steps.withColumn("slot", F.explode(slots)).groupBy("ecid", "slot").agg(
        those("start", F.col("at")).alias("started"), those("done", F.col("at")).alias("done"),
        those("field_error", F.struct("at", "interaction_id")).alias("errors"),
    )

    def write(batch: DataFrame, _: int) -> None:
        until = lambda start: F.timestamp_micros(F.unix_micros(start) + wait)
        left = F.filter("started", lambda s: ~F.exists("done", lambda d: d.between(s, until(s))))
        errors = lambda s: F.size(F.array_distinct(F.filter("errors", lambda e: e["at"].between(s, until(s)))["interaction_id"]))
        starts = F.transform(left, lambda s: F.struct(s.alias("started_at"), until(s).alias("due_at"), errors(s).alias("field_errors")))
        changed = batch.where(F.size("started") > 0).select("ecid", "slot", starts.alias("starts"))
        upsert(changed, root, ["ecid", "slot"], replace_rows(["ecid", "slot"]), buckets)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_abandoned_registrations(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Starts whose wait is over at ``as_of`` (default: now) without a registration."""
    now = F.current_timestamp() if as_of is None else F.lit(as_of)
    rows = read_keyed(spark, root, _TABLE).select("ecid", F.inline("starts")).where(F.col("due_at") < now)
    return rows.select("ecid", "started_at", F.col("field_errors").cast("long").alias("field_errors"))


ABANDONED_REGISTRATIONS_SQL = """
WITH f AS (
  SELECT DISTINCT ecid, occurred_at AS ts, "action", interaction_id FROM form_interactions
  WHERE form_name = 'user_registration' AND ecid IS NOT NULL AND occurred_at IS NOT NULL
), r AS (
  SELECT identityMap['ECID'][1].id AS ecid, "timestamp" AS ts FROM experience_events
  WHERE eventType = 'web.formFilledOut' AND _myorg.eventName = 'user_registration'
), s AS (SELECT DISTINCT ecid, ts FROM f WHERE "action" = 'start')
SELECT ecid, ts AS started_at,
       (SELECT COUNT(DISTINCT interaction_id) FROM f WHERE f.ecid = s.ecid AND "action" = 'field_error'
        AND f.ts BETWEEN s.ts AND s.ts + INTERVAL 30 MINUTE) AS field_errors
FROM s WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.ecid = s.ecid AND r.ts BETWEEN s.ts AND s.ts + INTERVAL 30 MINUTE)
"""
