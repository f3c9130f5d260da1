"""Key reconciliation and keyed upsert between two snapshots.

``reconcile_keys`` says which keys exist in both tables, only in the source or only in
the target.  ``upsert_by_key`` merges a source snapshot into a target table: matching
target rows are replaced, missing keys are created, nothing is deleted.  Keys compare
exactly and NULL matches NULL, as in ``GROUP BY``.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH, NEW, MISSING = "MATCH", "NEW", "MISSING"


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition equating ``keys`` with NULL matching NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def reconcile_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of either side with ``status`` MATCH, NEW (source only) or MISSING.

    One shuffle: both key sets are tagged, unioned and grouped, so duplicates collapse,
    NULL keys group together and each side is aggregated map-side first.
    """
    keys = list(keys)
    tagged = (
        source.select(*keys, F.lit(True).alias("_in_source"), F.lit(False).alias("_in_target"))
        .unionByName(target.select(*keys, F.lit(False).alias("_in_source"), F.lit(True).alias("_in_target")))
    )
    grouped = tagged.groupBy(*keys).agg(
        F.max("_in_source").alias("_in_source"), F.max("_in_target").alias("_in_target")
    )
    status = (
        F.when(F.col("_in_source") & F.col("_in_target"), MATCH)
        .when(F.col("_in_source"), NEW)
        .otherwise(MISSING)
    )
    return grouped.select(*keys, status.alias("status"))


def status_rank(status: Column) -> Column:
    """Sort position of a reconciliation status: MATCH, then NEW, then MISSING."""
    return F.when(status == MATCH, 0).when(status == NEW, 1).otherwise(2)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str]) -> DataFrame:
    """One row per key: the ``columns`` of the row with the greatest ``order``.

    ``max`` over a struct merges partially, so a key repeated many times costs one
    partial row per task before the shuffle.
    """
    packed = F.struct(order.alias("_order"), *[F.col(c) for c in columns])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in columns])


def upsert_by_key(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    keep: Sequence[str] = (),
    order: Column | None = None,
    created_defaults: dict[str, Column] | None = None,
    updated_overrides: dict[str, Column] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys`` and label each row in ``action``.

    * Every target row whose key is in the source is ``updated``: its columns take the
      winning source row's values whole (a source NULL wins), except ``keep`` columns
      which retain the target's value.  Every target row sharing that key is updated.
    * A source key absent from the target becomes one ``created`` row.
    * Target rows without a source key are unchanged with a NULL action.

    Among source rows sharing a key the one with the greatest ``order`` wins.
    ``created_defaults`` fills target columns the source lacks on created rows;
    ``updated_overrides`` sets columns on updated rows (e.g. an update time).
    """
    keys = list(keys)
    created_defaults = created_defaults or {}
    updated_overrides = updated_overrides or {}
    target_cols = target.columns
    from_source = [c for c in target_cols if c not in keys and c in source.columns]
    replaced = [c for c in from_source if c not in keep]
    order = order if order is not None else F.lit(0)
    winners = latest_per_key(source, keys, order, from_source)

    t = target.alias("t")
    w = winners.withColumn("_matched", F.lit(True)).alias("w")
    on = reduce(lambda a, b: a & b, [F.col(f"t.{k}").eqNullSafe(F.col(f"w.{k}")) for k in keys])
    matched = F.col("w._matched").isNotNull()
    merged_cols = []
    for c in target_cols:
        value = F.col(f"t.{c}")
        if c in replaced:
            value = F.when(matched, F.col(f"w.{c}")).otherwise(value)
        if c in updated_overrides:
            value = F.when(matched, updated_overrides[c]).otherwise(value)
        merged_cols.append(value.alias(c))
    merged = t.join(w, on, "left").select(*merged_cols, F.when(matched, F.lit("updated")).alias("action"))

    target_keys = target.select(*keys)
    created = winners.join(target_keys, null_safe_on(winners, target_keys, keys), "left_anti")
    created_cols = []
    for c in target_cols:
        if c in keys or c in from_source:
            created_cols.append(F.col(c).alias(c))
        else:
            default = created_defaults.get(c, F.lit(None))
            created_cols.append(default.cast(target.schema[c].dataType).alias(c))
    created = created.select(*created_cols, F.lit("created").alias("action"))
    return merged.unionByName(created)
