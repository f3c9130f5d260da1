"""Erase persons who have been silent for long from the event and profile tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import clock
from eventlens.functions.identity import STITCHED_NAMESPACES
from eventlens.operators.components import connected_components
from eventlens.sources.storage import ensure_checkpoint_dir


def identity_labels() -> Column:
    """All ids of a row as ``key:id``, whatever the letter case of their key; empty if there are none."""
    spelt = F.create_map(*(F.lit(x) for name in STITCHED_NAMESPACES for x in (name.lower(), name)))

    def labels(entry: Column) -> Column:
        key = F.try_element_at(spelt, F.lower(entry["key"]))
        return F.coalesce(F.transform(entry["value"], lambda i: F.concat(key, F.lit(":"), i["id"])), F.array().cast("array<string>"))

    found = F.flatten(F.transform(F.map_entries("identityMap"), labels))
    return F.coalesce(F.array_sort(F.array_distinct(F.array_compact(found))), F.array().cast("array<string>"))


def erase_inactive_persons(events: DataFrame, profiles: DataFrame, path: str, as_of=None, inactive_days: int = 180) -> DataFrame:
    """Write both tables without the persons whose latest event is over ``inactive_days`` old.

    Rows that share an id, also by way of others, are one person.  Persons without a dated event
    stay, and so do rows without ids.  ``path`` receives ``receipts`` (returned: one row per erased
    person), ``events`` and ``profiles``.  The given tables are only read.  Replace them when all
    three are written; after a stop before that, the same call does the whole work again.  The
    session's checkpoints hold the ids of all persons until they are cleaned up.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    label = identity_labels().alias("labels")
    none = F.lit(0).cast("long")
    # Visitors repeat the same ids on many rows, so rows are summed up by their ids first.
    held = (
        events.groupBy(label).agg(F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("event_rows"), none.alias("profile_rows"))
        .unionByName(profiles.groupBy(label).agg(F.lit(None).cast("timestamp").alias("last"), none.alias("event_rows"), F.count(F.lit(1)).alias("profile_rows")))
        .where("size(labels) > 0").withColumn("node", F.col("labels")[0])
    ).checkpoint()
    edges = held.select(F.col("node").alias("src"), F.explode("labels").alias("dst"))
    persons = connected_components(held.select("node"), edges)
    silent = (
        held.join(persons, "node").groupBy(F.col("component").alias("person_id"))
        .agg(F.max("last").alias("last_event_ts"), F.sum("event_rows").alias("event_rows"), F.sum("profile_rows").alias("profile_rows"))
        .where(F.col("last_event_ts") < clock.ts_lit(clock.minus_days(as_of, inactive_days)))
    )
    silent.write.mode("overwrite").parquet(f"{path}/receipts")
    receipts = spark.read.parquet(f"{path}/receipts")
    erased = persons.join(receipts, persons["component"] == receipts["person_id"], "left_semi").select("node")
    for name, table in ("events", events), ("profiles", profiles):
        kept = table.withColumn("node", F.get(identity_labels(), F.lit(0))).join(erased, "node", "left_anti")
        kept.select(table.columns).write.mode("overwrite").parquet(f"{path}/{name}")
    return receipts
