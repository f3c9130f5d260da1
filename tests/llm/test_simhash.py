"""Near-duplicate groups against comparing every pair."""

import random

import pytest
import xxhash

from eventlens.llm.simhash import _crowded_links, group_near_duplicates, keep_one_per_group, near_links, simhash
from eventlens.operators.components import connected_components


def _groups(prints, max_bits):
    """Smallest member by flooding over all pairs."""
    left, found = set(prints), {}
    while left:
        group = todo = {min(left)}
        while todo:
            left -= todo
            todo = {b for b in left if any(((a ^ b) % 2**64).bit_count() <= max_bits for a in todo)}
            group = group | todo
        found |= {p: min(group) for p in group}
    return found


def _made_up_prints():
    rng = random.Random(5)
    prints = set()
    for _ in range(40):
        p = rng.getrandbits(64) - 2**63
        for _ in range(rng.choice([1, 3, 12])):
            prints.add(p)
            for _ in range(rng.choice([1, 2, 3, 4])):
                bit = rng.randrange(64)
                p ^= 1 << bit if bit < 63 else -(1 << 63)
    return sorted(prints)


@pytest.mark.parametrize("max_bits, crowded", [(3, 2000), (3, 1), (2, 2000), (1, 1), (0, 1)])
def test_links_connect_what_all_pairs_connect(spark, max_bits, crowded):
    prints = _made_up_prints()
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), max_bits, crowded)
    assert all(((r.src ^ r.dst) % 2**64).bit_count() <= max_bits for r in links.collect())
    nodes = spark.createDataFrame([(p,) for p in prints], "node long")
    got = {r.node: r.component for r in connected_components(nodes, links).collect()}
    assert got == _groups(prints, max_bits)


def test_crowded_cells_are_linked_in_proportion(spark):
    prints = spark.createDataFrame([(i,) for i in range(64)], "fp long")
    assert _crowded_links(prints, 1).count() <= 64 * 65


def test_fingerprint_takes_the_majority_of_each_bit():
    text = "One two\tthree FOUR\n\n five one two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text) % 2**64 == expected
    assert simhash("Two words") % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash(None) == simhash(" \n") == 0


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(3, "a b c d", 1), (1, "a  B c\nd", 2), (3, "a b c d", 1), (4, None, None), (5, "", 0), (None, "x y z", 7), (9, long, 0), (8, long, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp long")
    got = sorted((r.doc_id or 0, r.component_id) for r in group_near_duplicates(docs).collect())
    assert got == [(0, None), (1, 1), (3, 1), (3, 1), (4, 4), (5, 4), (8, 8), (9, 8)]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 8]
    assert group_near_duplicates(docs.limit(0)).count() == 0
