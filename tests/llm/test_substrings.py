"""Documents without repeated windows of words, against looking up every window."""

import os
import random
from hashlib import sha256

import pytest

from eventlens.llm.jobs import documents_without_repeats
from eventlens.llm.substrings import remove_repeated


def _left(docs, n):
    """doc_id -> (kept words joined, number of words, number removed)."""
    seen, got = set(), {}
    for d, text in sorted(docs, key=lambda x: x[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - n + 1):
            window = tuple(words[i : i + n])
            if window in seen:
                gone.update(range(i, i + n))
            seen.add(window)
        got[d] = (b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone))
    return got


@pytest.mark.parametrize("n", [4, 9, 20])
def test_words_left_equal_those_of_all_windows(spark, n):
    rng = random.Random(n)
    some = lambda k: [f"w{rng.randrange(10**5)}" for _ in range(k)]
    passages = [some(k) for k in (n - 1, n, n + 1, 2 * n, 5 * n, 200)]
    passages += [p[: len(p) // 2 + 1] + ["other"] + p[len(p) // 2 + 1 :] for p in passages] + [["same"] * 60, ["a", "b"] * 40]
    docs = []
    for i in range(150):
        words = some(rng.randrange(3 * n))
        for passage in rng.choices(passages, k=rng.choice([0, 1, 2, 4])):
            words += passage + some(rng.choice([0, 1, 5, 30]))
        docs.append((i, rng.choice([" ", "\t \n"]).join(words)))
    docs += [(200 + i, docs[7][1]) for i in range(40)]
    rng.shuffle(docs)
    rows = remove_repeated(spark.createDataFrame(docs, "doc_id long, text string").repartition(6), window=n).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in rows} == _left(docs, n) and len(rows) == len(docs)


def test_odd_rows(spark):
    """NULL and empty texts, a very long one, repeated rows, no id, and columns with the names used inside."""
    long = " ".join(f"x{i}" for i in range(300_000))
    docs = [(5, None), (6, ""), (7, " \n"), (8, "été x y"), (1, long), (2, long + " z")]
    rows = [(*r, "a", 1) for r in [*docs, (1, long), (None, long)]]
    table = spark.createDataFrame(rows, "doc_id int, text string, key string, start int")
    got = remove_repeated(table).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == _left(docs, 20) and len(got) == len(docs) + 1
    assert remove_repeated(table.limit(0)).count() == 0


def test_the_digest_of_every_document(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()
    want = {d: (n, gone, sha256(text.encode()).hexdigest()) for d, (text, n, gone) in _left(docs, 20).items()}
    assert {r[0]: tuple(r[1:]) for r in documents_without_repeats(spark, sf0001).collect()} == want
