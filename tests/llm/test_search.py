"""Ranked documents against scoring every document for every item."""

import math
import os
import random
import re
from collections import Counter

import pytest

from eventlens.llm.jobs import benchmark_search
from eventlens.llm.search import rank_documents

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return _WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, top):
    counts = [(d, Counter(_words(text))) for d, text in docs]
    total = sum(sum(c.values()) for _, c in counts)
    n_docs = sum(bool(c) for _, c in counts)
    spread = Counter(w for _, c in counts for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for w, n in spread.items()}
    asked = {}
    for i, text in items:
        asked.setdefault(i, []).extend(_words(text))
    rows = []
    for i, words in asked.items():
        scored = []
        for d, c in counts:
            length = 75 + 25 * sum(c.values()) * n_docs // total if total else 0
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 12 * length)) for w in words if w in c)
            if score > 0:
                scored.append((-score, d))
        rows += [(i, rank, d, -score) for rank, (score, d) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows, key=str)


def _found(rows):
    return sorted(map(tuple, rows.collect()), key=str)


@pytest.mark.parametrize("top", [1, 5, 40])
def test_ranks_equal_those_of_all_documents(spark, top):
    rng = random.Random(top)
    words = [f"{c}{i}" for i in range(40) for c in "abÉ"]
    some = lambda k: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=k))
    docs = [(i, some(rng.choice([0, 3, 20, 200]))) for i in range(400)] + [(400 + i, "same words a1 A1") for i in range(50)]
    items = [(i, some(rng.choice([1, 5, 60]))) for i in range(30)] + [(99, "SAME-words"), (98, "unheard of")]
    rng.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    assert _found(rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), top=top)) == _ranked(docs, items, top)


def test_odd_rows(spark):
    """NULLs, repeated rows and items, a very long text, no id, and columns with the names used inside."""
    docs = [(1, None), (2, ""), (3, "x y"), (3, "x y"), (4, "x " * 500_000 + "rare"), (5, "z")]
    items = [(1, "x rare"), (1, "y"), (None, "z"), (2, None), (3, "")]
    table = spark.createDataFrame([(*r, "w", 1) for r in [*docs, (None, "x rare")]], "doc_id long, text string, words string, score int")
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, doc_id int")
    assert _found(rank_documents(table, asked)) == _ranked(docs, items, 20)
    assert rank_documents(table.limit(0), asked).count() == rank_documents(table, asked.limit(0)).count() == 0


def test_every_benchmark_item(spark, sf001):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).select(*columns).collect()]
    assert _found(benchmark_search(spark, sf001)) == _ranked(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"), 20)
