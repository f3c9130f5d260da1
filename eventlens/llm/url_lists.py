"""Judge web captures by the URL lists that were in force when each was fetched.

Lists change: a host is added one day and removed another.  The dated entries of a rule
become intervals in which it holds, and every capture is joined with the intervals around
its fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rule_intervals(entries: DataFrame) -> DataFrame:
    """When each rule of each list holds: ``list_name``, ``rule``, ``since``, ``until`` (exclusive).

    ``entries`` has ``list_name``, ``rule`` (a host, or a host and the start of a path),
    ``action`` (``add`` or ``remove``) and ``listed_at``.  Entries of the same instant
    count once, and a removal wins.  A rule that was not removed has no ``until``.
    Entries without a rule or a time, or with another action, are ignored.
    """
    known = entries.where("rule is not null and listed_at is not null and action in ('add', 'remove')")
    once = known.groupBy("list_name", F.rtrim(F.lower("rule"), F.lit("/")).alias("rule"), "listed_at").agg(F.max("action").alias("action"))
    order = Window.partitionBy("list_name", "rule").orderBy("listed_at")
    return (
        once.select("list_name", "rule", "action", F.col("listed_at").alias("since"), F.lead("listed_at").over(order).alias("until"))
        .where("action = 'add'").drop("action")
    )


def _rule_keys(url: str):
    """Every rule that covers a URL: its host and parent domains, alone and with each start of the path."""
    rest = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*$", "")
    host = F.lower(F.regexp_replace(F.substring_index(rest, "/", 1), r"^.*@|\.?(:[0-9]*)?$", ""))
    labels, steps = F.split(host, r"\."), F.filter(F.split(F.lower(rest), "/"), lambda s: s != "")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1))),
        lambda i: F.concat(F.when(i > 1, "/").otherwise(""), F.array_join(F.slice(steps, 2, i - 1), "/")),
    )
    return F.array_distinct(F.flatten(F.transform(parents, lambda p: F.transform(starts, lambda s: F.concat(p, s)))))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``blocked``, and the ``lists`` and ``rules`` that held at ``fetched_at``.

    A capture is blocked while any list holds its host, a parent domain, or either with the
    start of its path.  Equal URLs of the same instant are judged once.  Without a URL or a
    time a capture is not blocked.  Columns that already have these three names are replaced.
    """
    visits = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    keyed = visits.select("url", "fetched_at", F.explode(_rule_keys("url")).alias("rule"))
    held = (
        keyed.join(rule_intervals(entries), "rule")
        .where("since <= fetched_at and (until is null or fetched_at < until)")
        .groupBy("url", "fetched_at")
        .agg(F.sort_array(F.collect_set("list_name")).alias("lists"), F.sort_array(F.collect_set("rule")).alias("rules"))
    )
    kept = [c for c in captures.columns if c not in ("blocked", "lists", "rules")]
    return (
        captures.select(kept).join(held, ["url", "fetched_at"], "left")
        .select(*kept, F.col("rules").isNotNull().alias("blocked"), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), F.coalesce("rules", F.array().cast("array<string>")).alias("rules"))
    )
