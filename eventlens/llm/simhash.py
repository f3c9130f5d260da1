"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in few bits also have similar bit counts in every segment:
the Manhattan distance between their vectors of segment counts never exceeds the number
of differing bits.  Fingerprints are cut into two halves of sixteen 2-bit segments.  If at
most three bits differ, one half differs by at most one, so its counts are equal or one
step apart: the two lie in the same or in neighbouring cells of a grid.  The join on grid
cells finds every such pair, and the fingerprints themselves then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.components import connected_components
from eventlens.sources.storage import ensure_checkpoint_dir

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    hashes = np.array([xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(last)], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(2 * set_bits > last, bitorder="little").view("<i8")[0])


def fingerprints(shingle: int):
    """A column function for the fingerprint of a text; bit i is set if more than half of
    the hashes of its word shingles have it.  Letters A-Z count as lower case."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle) for t in batch], dtype="int64")

    return of


def _cells(prints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The grid cell of each half, and the neighbouring cells that may hold near ones.

    A cell is the sixteen segment counts of a half, two bits each.  Of two cells one step
    apart, one has an odd total of set bits, so only those look around.
    """
    halves = F.array(F.col("fp").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fp", 32))
    own = prints.select("fp", F.posexplode(halves).alias("half", "bits")).select(
        "fp", "half", (F.col("bits") - F.shiftright("bits", 1).bitwiseAND(0x55555555)).alias("cell"),
        F.bit_count("bits").alias("total"),
    )
    steps = F.expr("""filter(flatten(transform(sequence(0, 15), s -> array(
        if((shiftright(cell, 2 * s) & 3) < 2, cell + shiftleft(1L, 2 * s), null),
        if((shiftright(cell, 2 * s) & 3) > 0, cell - shiftleft(1L, 2 * s), null)))), c -> c is not null)""")
    near = own.where("total % 2 = 1").select("fp", "half", F.explode(steps).alias("cell"))
    return own.select("fp", "half", "cell"), near


def _flipped(prints: DataFrame, bits: int) -> DataFrame:
    """Every fingerprint with each value (``at``) at most ``bits`` (0 to 2) bits away from it."""
    out = prints.select("fp", F.col("fp").alias("at"), F.lit(-1).alias("last"))
    for _ in range(bits):
        out = out.select("fp", "at", "last", F.explode(F.sequence(F.greatest("last", F.lit(-1)), F.lit(63))).alias("bit"))
        out = out.where("bit > last or bit = -1").select(
            "fp", F.expr("if(bit < 0, at, at ^ shiftleft(1L, bit))").alias("at"), F.col("bit").alias("last")
        )
    return out.select("fp", "at")


def _crowded_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect ``prints`` as all their pairs would, in proportion to their number.

    Two fingerprints are near if some value lies within half of ``max_bits`` of one and
    the rest of the other.  All that reach a value are linked to one that is closest to it.
    """
    hubs = _flipped(prints, max_bits // 2).groupBy("at").agg(F.min("fp").alias("dst"))
    return _flipped(prints, max_bits - max_bits // 2).join(hubs, "at").select(F.col("fp").alias("src"), "dst")


def near_links(prints: DataFrame, max_bits: int, crowded: int = 2000) -> DataFrame:
    """Links (``src``, ``dst``) that connect distinct fingerprints ``fp`` at most ``max_bits`` apart.

    Cells with more than ``crowded`` fingerprints aren't compared pair by pair.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds fingerprints up to three bits apart")
    own, near = _cells(prints)
    probes = own.withColumn("same", F.lit(True)).unionByName(near.withColumn("same", F.lit(False)))
    full = own.groupBy("half", "cell").count().where(F.col("count") > crowded).select("half", "cell").checkpoint()
    more = None
    if not full.isEmpty():
        more = _crowded_links(probes.join(full, ["half", "cell"], "left_semi").select("fp").distinct(), max_bits)
        own = own.join(full, ["half", "cell"], "left_anti")
    close = (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits) & (~F.col("same") | (F.col("a.fp") < F.col("b.fp")))
    links = (
        probes.alias("a")
        .join(own.alias("b"), (F.col("a.half") == F.col("b.half")) & (F.col("a.cell") == F.col("b.cell")) & close)
        .select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst"))
    )
    return links if more is None else links.unionByName(more)


def group_near_duplicates(docs: DataFrame, *, shingle: int = 3, max_bits: int = 3, crowded: int = 2000) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).  A text
    with fewer words than a shingle counts as one shingle; empty and NULL texts have
    fingerprint zero and are linked like others.  Rows without an id take part; their
    group has no ``component_id`` if no row in it has one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprints(shingle)("text").alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    links = near_links(prints.select("fp"), max_bits, crowded).checkpoint()
    linked = connected_components(links.select(F.col("src").alias("node")), links).withColumnRenamed("node", "fp")
    smallest = linked.join(prints, "fp").groupBy("component").agg(F.min("first").alias("least"))
    named = linked.join(smallest, "component").select("fp", "least")
    # Written first: a fingerprint that many documents share can then be split over tasks in the last join.
    groups = prints.join(named, "fp", "left").select("fp", F.coalesce("least", "first").alias("component_id")).checkpoint()
    return marked.join(groups, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, *, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group, columns unchanged.

    Rows that share an id stay or go together; rows without an id stay.
    """
    groups = group_near_duplicates(docs, shingle=shingle, max_bits=max_bits)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
