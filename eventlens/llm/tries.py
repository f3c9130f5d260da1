"""Count how many conversations share an opening, in a prefix tree over all of them.

Every distinct turn gets a number, so a conversation is a sequence of numbers.  Sorted by
sequence, the conversations are cut into shards of neighbours, and each shard builds a
ternary search tree of its own.  Only the paths to a shard's first and last conversation
can go on in another shard; the nodes on them are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sources.storage import job_dir

_NODE = "depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"


def _medians(n: int) -> Iterator[int]:
    """0..n-1 so that each comes after the middle of the part it lies in."""
    parts = [(0, n)]
    while parts:
        low, high = parts.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(middle + 1, high), (low, middle)]


class _Tree:
    """A ternary search tree over turn numbers; node 0 is the root, and 0 as a link means none."""

    def __init__(self) -> None:
        self.turn, self.size, self.parent, self.depth = [0], [0], [0], [0]
        self.low, self.same, self.high = [0], [0], [0]

    def insert(self, turns: list[int], sizes: list[int]) -> list[int]:
        """The nodes on the path of a conversation, made where they are missing."""
        node, path = 0, [0]
        for turn, size in zip(turns, sizes):
            links, at = self.same, node
            while node := links[at]:
                here = self.turn[node]
                if turn == here:
                    break
                links, at = (self.low if turn < here else self.high), node
            else:
                node = links[at] = len(self.turn)
                for column, value in ((self.turn, turn), (self.size, size), (self.parent, path[-1]), (self.depth, len(path))):
                    column.append(value)
                for column in (self.low, self.same, self.high):
                    column.append(0)
            path.append(node)
        return path


def _path_keys(turns: list[int]) -> list[bytes]:
    """A digest for every opening of a conversation, the empty one first."""
    digest = blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in turns:
        digest.update(turn.to_bytes(8, "little", signed=True))
        keys.append(digest.digest())
    return keys


def _shard_nodes(ids: np.ndarray, turns: list[np.ndarray], sizes: list[np.ndarray]) -> pd.DataFrame:
    """The nodes of a shard's tree.  Those on its first and last path have a ``key``; their
    leaves, children and savings leave out what lies on these paths."""
    firsts = [0] + [i for i in range(1, len(turns)) if not np.array_equal(turns[i], turns[i - 1])]
    tree, ends = _Tree(), {}
    for k in _medians(len(firsts)):
        i, stop = firsts[k], firsts[k + 1] if k + 1 < len(firsts) else len(turns)
        ends[tree.insert(turns[i].tolist(), sizes[i].tolist())[-1]] = ids[i:stop]
    keys: list[bytes | None] = [None] * len(tree.turn)
    for i in (0, -1):
        for node, key in zip(tree.insert(turns[i].tolist(), sizes[i].tolist()), _path_keys(turns[i].tolist())):
            keys[node] = key
    n = len(keys)
    members, smallest, children, leaves, saved = [0] * n, [np.iinfo(np.int64).max] * n, [0] * n, [0] * n, [0] * n
    for node, listed in ends.items():
        members[node], smallest[node] = len(listed), int(listed[0])
    for node in range(n - 1, -1, -1):  # a node is always older than those below it
        above = tree.parent[node]
        if keys[node] is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * tree.size[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        if node:
            members[above] += members[node]
            smallest[above] = min(smallest[above], smallest[node])
    return pd.DataFrame({
        "key": keys, "parent_key": [None if i == 0 else keys[p] for i, p in enumerate(tree.parent)],
        "depth": tree.depth, "conv_id": smallest,
        "parent_conv_id": pd.array([None if keys[p] else smallest[p] for p in tree.parent], "Int64"),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_bytes": saved, "size": tree.size,
        "ends": [ends.get(i) for i in range(n)],
    })


def _shards(batches: Iterator[pd.DataFrame], shard_turns: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        shard = np.cumsum(batch["turns"].map(len).to_numpy()) // shard_turns
        for _, part in batch.groupby(shard):
            yield _shard_nodes(part["conv_id"].to_numpy(), part["turns"].tolist(), part["sizes"].tolist())


def _joined_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the nodes on the shards' first and last paths, the deepest first."""
    nodes = pd.concat(batches).sort_values("depth", ascending=False, ignore_index=True)
    at = {key: i for i, key in enumerate(nodes["key"])}
    children, leaves, saved = (nodes[c].tolist() for c in ("n_children", "n_leaves", "saved_bytes"))
    smallest, above = nodes["conv_id"].tolist(), [at.get(key) for key in nodes["parent_key"]]
    own = ((nodes["n_convs"] - 1) * nodes["size"]).tolist()
    for i, parent in enumerate(above):
        leaves[i] = leaves[i] or 1
        saved[i] += own[i]
        if parent is not None:
            children[parent] += 1
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    yield nodes.assign(
        n_children=children, n_leaves=leaves, saved_bytes=saved,
        parent_conv_id=pd.array([None if p is None else smallest[p] for p in above], "Int64"),
    )[["key", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]]


def conversation_tree(
    turns: DataFrame, conversations: DataFrame | None = None, *, shard_turns: int = 200_000
) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns two tables.  The first has one row for every distinct opening (its turns' roles and
    texts): ``depth`` is its number of turns, and ``conv_id`` the smallest id of the ``n_convs``
    conversations that start with it.  Both together name a node.  ``parent_conv_id`` is the
    ``conv_id`` of the opening one turn shorter, ``n_children`` counts those one turn longer,
    ``n_leaves`` the openings in its subtree, itself included, that nothing follows, and
    ``saved_bytes`` the UTF-8 bytes of text there that need no second copy.  The second table lists the conversations that end at
    a node: ``conv_id``, ``depth`` and ``ends``, ids in ascending order; a node with many has
    several rows, whose lists follow one another in the order of their first ids.

    ``conversations`` may name further ``conv_id``s, which have no turns if ``turns`` has none.
    Turns are ordered by number, NULL first; equal numbers by what they say.  A NULL role or text
    is an empty one, a repeated row a further turn.  Rows without a ``conv_id`` are left out;
    other columns are ignored; without any conversation both tables are empty.  A shard's tree
    holds about ``shard_turns`` turns, or one longer conversation, as numbers without their texts.
    """
    spark = turns.sparkSession
    folder = job_dir(spark, "conversation-tree")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = written(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).alias("size"),
        F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("digest"),
    ), "turns")
    dictionary = written(said.select("digest").distinct(), "dictionary").withColumn("id", F.monotonically_increasing_id())
    told = F.sort_array(F.collect_list(F.struct("turn", "digest", "id", "size")))
    sequences = said.join(dictionary, "digest").groupBy("conv_id").agg(told.alias("told"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        sequences = sequences.join(named, "conv_id", "full")
    listed = lambda field, kind: F.coalesce(F.col(f"told.{field}"), F.array().cast(f"array<{kind}>"))
    sequences = written(sequences.select("conv_id", listed("id", "long").alias("turns"), listed("size", "int").alias("sizes")), "sequences")

    # Equal conversations are dealt out by id, so that many copies of one do not meet in one task.
    pieces = written(
        sequences.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
        .mapInPandas(partial(_shards, shard_turns=shard_turns), f"key binary, parent_key binary, {_NODE}, size long, ends array<long>"), "pieces"
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    shared = pieces.where("key is not null").groupBy("key", "parent_key", "depth", "size").agg(F.min("conv_id").alias("conv_id"), *sums)
    # Two paths for every shard: few rows beside those of the shards.
    shared = written(shared.coalesce(1).mapInPandas(_joined_paths, f"key binary, {_NODE}"), "shared")
    whole = pieces.where("key is null")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    nodes = shared.select(columns).unionByName(whole.where("parent_key is null").select(columns)).unionByName(
        whole.drop("parent_conv_id").join(above, "parent_key").withColumnRenamed("above", "parent_conv_id").select(columns)
    )
    ends = whole.where("ends is not null").select("conv_id", "depth", "ends").unionByName(
        pieces.where("key is not null and ends is not null").select("key", "ends").join(shared, "key").select("conv_id", "depth", "ends")
    )
    return nodes, ends
