"""Tables with one row per key that batches upsert into, and that survive a stop at any moment.

Rows lie in buckets by the hash of their key, and a batch rewrites only the buckets whose
keys it holds.  Every bucket has two places: the new rows go to the one not in use, and a
small index file, written last, says which places count.  So a stop before that leaves the
table as it was, and a batch that is run again starts from there.

Where batches are small beside the table, their rows can first be put next to the buckets,
and be merged into these for many batches at once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.sources.storage import write_partitions


def _index(root: str) -> dict:
    """The newest complete index: its version, and the place in use of every bucket.

    There are two index files in turns, so one is always whole while the other is written.
    """
    storage, base = fs.FileSystem.from_uri(root)
    newest = {"version": 0, "places": {}, "added": {}}
    for name in ("index-0.json", "index-1.json"):
        try:
            with storage.open_input_stream(f"{base}/{name}") as file:
                found = json.loads(file.read())
        except (FileNotFoundError, ValueError):  # not written yet, or cut off by a stop
            continue
        newest = max(newest, found, key=lambda index: index["version"])
    return newest


def _write_index(root: str, version: int, places: dict[str, int], added: dict[str, str]) -> None:
    storage, base = fs.FileSystem.from_uri(root)
    with storage.open_output_stream(f"{base}/index-{version % 2}.json") as file:
        file.write(json.dumps({"version": version, "places": places, "added": added}).encode())


def _rows(spark: SparkSession, root: str, schema: StructType, places: dict[str, int]) -> DataFrame:
    paths = [f"{root}/place={place}/bucket={bucket}" for bucket, place in places.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """The rows of the table at ``root``; none if no batch has been written yet."""
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return _rows(spark, root, schema, _index(root)["places"])


def replace_rows(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which the rows of a batch take the place of those with the same ``keys``."""
    return lambda current, changed: changed.unionByName(current.join(changed.select(keys).distinct(), keys, "left_anti"))


def write_batch(changed: DataFrame, root: str) -> str:
    """Write a batch's rows next to the buckets; they count once ``add_batch`` names their folder."""
    folder = f"added-{uuid.uuid4().hex}"
    changed.write.parquet(f"{root}/{folder}")
    return folder


def add_batch(root: str, batch: str, folder: str) -> int:
    """Make a written batch part of the table, in place of the rows it has added there before.

    This takes no longer for a large table.  Returns how many batches now wait for an ``upsert``
    of what ``read_added`` gives.
    """
    index = _index(root)
    added = index["added"] | {batch: folder}
    _write_index(root, index["version"] + 1, index["places"], added)
    return len(added)


def read_added(spark: SparkSession, root: str, schema: StructType | str) -> tuple[DataFrame, list[str]]:
    """The rows that wait next to the buckets, and the batches that they are from."""
    added = _index(root)["added"]
    paths = [f"{root}/{folder}" for folder in added.values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema), list(added)


def upsert(
    changed: DataFrame, root: str, keys: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = 16, added: Collection[str] = ()
) -> None:
    """Merge a batch into the table at ``root``.

    ``merge`` takes the table's rows in the buckets concerned and the ``changed`` ones, both with
    the columns of ``changed``, and returns the rows to keep there.  Always use the same number
    of ``buckets`` for a table: one task writes each, so use more for more rows.  ``added`` names
    the waiting batches that ``changed`` holds; from then on they are part of the buckets.
    """
    spark = changed.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    changed = changed.persist()
    try:
        touched = [str(b) for b in changed.agg(F.collect_set(bucket)).first()[0]]
        if not touched and not added:
            return
        index = _index(root)
        places = index["places"] | {b: 1 - index["places"].get(b, 1) for b in touched}
        if touched:
            current = _rows(spark, root, changed.schema, {b: p for b, p in index["places"].items() if b in touched})
            place = F.element_at(F.create_map(*(F.lit(x) for b in touched for x in (int(b), places[b]))), F.col("bucket"))
            merged = merge(current, changed).withColumn("bucket", bucket).withColumn("place", place)
            write_partitions(merged.repartition("bucket"), root, ["place", "bucket"])
    finally:
        changed.unpersist()
    _write_index(root, index["version"] + 1, places, {b: folder for b, folder in index["added"].items() if b not in added})
