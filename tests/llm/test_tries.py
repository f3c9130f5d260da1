"""The prefix tree of conversations against plain Python over every opening."""

import random
from collections import defaultdict

import pytest

from eventlens.llm.tries import conversation_tree


def _by_openings(conversations):
    """(conv_id, depth) -> the other columns and the ids that end there."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = defaultdict(list)
    for opening in members:
        for d in range(len(opening) + 1):
            below[opening[:d]].append(opening)
    childless = lambda o: not any(len(x) == len(o) + 1 for x in below[o])
    cost = lambda o: (len(members[o]) - 1) * len(o[-1][1].encode()) if o else 0
    return {
        (ids[0], len(o)): (
            members[o[:-1]][0] if o else None, len(ids), sum(len(x) == len(o) + 1 for x in below[o]),
            sum(map(childless, below[o])), sum(map(cost, below[o])), [c for c in ids if len(conversations[c]) == len(o)],
        )
        for o, ids in members.items()
    }


def _found(nodes, ends):
    listed = defaultdict(list)
    for r in sorted(ends.collect(), key=lambda r: r.ends[0]):
        listed[r.conv_id, r.depth] += r.ends
    rows = nodes.collect()
    assert len({(r.conv_id, r.depth) for r in rows}) == len(rows)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, listed[r.conv_id, r.depth]) for r in rows}


@pytest.mark.parametrize("shard_turns", [1, 7, 60, 200_000])
def test_nodes_equal_those_of_all_openings(spark, shard_turns):
    """Made-up turns, few enough that many openings agree; a quarter of the conversations are copies of one."""
    rng = random.Random(shard_turns)
    said = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), ("", ""), ("user", "what now")]
    conversations = {c: rng.choices(said, k=rng.randrange(7)) for c in range(150)} | {c: said * 3 for c in range(150, 200)}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    named = spark.createDataFrame([(c,) for c in [*conversations, 3, None]], "conv_id long")
    assert _found(*conversation_tree(turns, named, shard_turns=shard_turns)) == _by_openings(conversations)


def test_odd_rows(spark):
    """NULLs, repeated rows, turns with the same number, long texts and columns with the names used inside."""
    long = "x" * 3_000_000
    rows = [(1, 1, "user", "b"), (1, None, None, None), (2, None, "", ""), (2, 5, "user", "b"), (3, 1, "user", long), (3, 1, "user", long),
            (None, 1, "user", "b"), (4, 2, "user", "x"), (4, 2, "user", "y"), (5, 2, "user", "y"), (5, 2, "user", "x")]
    turns = spark.createDataFrame([(*r, "k", 1) for r in rows], "conv_id int, turn int, role string, text string, key string, size int")
    got = _found(*conversation_tree(turns))
    assert got[1, 0] == (None, 5, 3, 3, 3, [])
    assert got[1, 2] == (1, 2, 0, 1, 1, [1, 2]) and got[3, 2] == (3, 1, 0, 1, 0, [3]) and got[4, 2] == (4, 2, 0, 1, 1, [4, 5])
    nodes, ends = conversation_tree(turns.limit(0))
    assert nodes.count() == ends.count() == 0
