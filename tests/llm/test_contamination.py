"""Benchmark search against exact edit distances, with edits at random places."""

import random

import numpy as np

from eventlens.llm.contamination import drop_leaking, find_leaks, fitting_distance

WORDS = [a + b + c for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo") for c in ("x", "y", "z")]


def _fit(item, words):
    costs = [0] * (len(words) + 1)
    for i, w in enumerate(item, 1):
        row = [i]
        for j, v in enumerate(words, 1):
            row.append(min(costs[j] + 1, row[-1] + 1, costs[j - 1] + (w != v)))
        costs = row
    return min(costs)


def test_fitting_distance_equals_the_textbook_table():
    rng = random.Random(2)
    for _ in range(200):
        item, words = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (7, 12))
        got, end = fitting_distance(np.array(item, np.uint64), np.array(words, np.uint64))
        assert got == _fit(item, words) and 0 <= end <= len(words)


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at, kind = rng.randrange(len(words)), rng.random()
        words[at : at + (kind < 0.7)] = [] if kind < 0.35 else [rng.choice(WORDS)]
    return words


def test_edited_copies_are_found_and_other_texts_are_not(spark):
    rng = random.Random(4)
    items = [(i, [rng.choice(WORDS) for _ in range(rng.choice([9, 20, 35, 70]))]) for i in range(60)]
    docs, planted = [], {}
    for i, words in items:
        for share in (0, 0.05, 0.1, 0.2):
            around = [[rng.choice(WORDS) for _ in range(40)] for _ in range(2)]
            copy = _edited(rng, words, int(share * len(words)))
            docs.append((len(docs), " ".join(around[0] + copy + around[1]).capitalize()))
            planted[docs[-1][0]] = i, share
    clean = [(1000 + k, " ".join(rng.choice(WORDS) for _ in range(300))) for k in range(50)]
    table = spark.createDataFrame(docs + clean, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, ", ".join(w)) for i, w in items], "item_id int, text string")
    rows = find_leaks(table, benchmark, block=25).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    texts, by_item = dict(docs + clean), dict(items)
    for r in rows:  # every row is right
        stretch = texts[r.doc_id].lower().split()[r.start_word : r.end_word]
        assert r.edits <= 0.2 * len(by_item[r.item_id]) and _fit(by_item[r.item_id], stretch) == r.edits
    for share, recall in ((0, 1), (0.05, 0.97), (0.1, 0.95), (0.2, 0.9)):
        wanted = [(d, i) for d, (i, s) in planted.items() if s == share]
        assert sum(w in found for w in wanted) >= recall * len(wanted), share
    assert not any(d >= 1000 for d, _ in found)
    assert {r.doc_id for r in drop_leaking(table, benchmark).collect()} == set(texts) - {d for d, _ in found}


def test_items_are_found_wherever_their_edits_lie(spark):
    rng = random.Random(8)
    docs = []
    items = [(i, [rng.choice(WORDS) for _ in range(n)]) for i, n in enumerate([5, 16, 30, 31, 55, 100, 200, 400] * 3)]
    for i, words in items:
        edits = len(words) // 5
        other, around = ([rng.choice(WORDS) for _ in range(n)] for n in (edits, 40))
        spread = [f"new{k}" if k % 5 == 4 else w for k, w in enumerate(words)]
        for copy in (words[edits:], other + words[edits:], words[:-edits], words[:-edits] + other, spread):
            docs.append((i * 10 + len(docs) % 5, " ".join(around + copy + around)))
        docs.append((i * 10 + 5, " ".join(copy * 2)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    rows = [(r.doc_id, r.item_id) for r in find_leaks(table, benchmark).collect()]
    assert {(d, d // 10) for d, _ in docs} <= set(rows)
    assert all(rows.count((i * 10 + 5, i)) == 2 for i, _ in items)
    assert drop_leaking(table, benchmark).count() == 0


def test_odd_rows(spark):
    words = " ".join(WORDS)
    long = " ".join(WORDS[::-1] * 3000) + " " + words
    docs = spark.createDataFrame([(1, words, 0), (1, words, 0), (None, "x " + words.upper() + "!", 0), (2, None, 0), (3, "", 0), (4, long, 0)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([("a", words), (None, None), ("b", ""), ("a", words)], "item_id string, text string")
    assert sorted((r.doc_id or 0, r.item_id, r.edits) for r in find_leaks(docs, items).collect()) == [(d, "a", 0) for d in (0, 0, 1, 1, 1, 1, 4, 4)]
    kept = drop_leaking(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert find_leaks(docs, items.limit(0)).count() == find_leaks(docs.limit(0), items).count() == 0


def test_very_short_items_match_whole_texts_only(spark):
    texts = ["The answer is near.", "the ANSWER!", "Why not?", "Why? The answer", "Why", "one two three four", "one two three four five", "x one two three four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Why?"), (2, "The answer"), (3, "one, two, three, four")], "item_id long, text string")
    for edited in (0.2, 0.5):
        found = find_leaks(docs, items, max_edited=edited)
        assert sorted((r.doc_id, r.item_id, r.start_word, r.end_word, r.edits) for r in found.collect()) == [(1, 2, 0, 2, 0), (4, 1, 0, 1, 0), (5, 3, 0, 4, 0)]
    assert sorted(r.doc_id for r in drop_leaking(docs, items).collect()) == [0, 2, 3, 6, 7]
