"""Shared passages against comparing every window of words."""

import random
from collections import defaultdict

from eventlens.llm.repeats import find_repeats


def _by_windows(docs, n):
    """Words of each document inside a window that also stands in another document."""
    owners = defaultdict(set)
    texts = {d: (t or "").split() for d, t in docs}
    for d, words in texts.items():
        for i in range(len(words) - n + 1):
            owners[tuple(words[i : i + n])].add(d)
    return {
        d: sorted({i + k for i in range(len(words) - n + 1) if len(owners[tuple(words[i : i + n])]) > 1 for k in range(n)})
        for d, words in texts.items()
    }


def test_passages_equal_those_of_all_windows(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 60, 90, 300)]
    docs = []
    for i in range(80):
        words = [word() for _ in range(rng.randrange(80))]
        for passage in rng.sample(passages, rng.choice([0, 1, 2])):
            words += passage + [word() for _ in range(rng.randrange(60))]
        docs.append((i, " ".join(words)))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    got = defaultdict(set)
    for r in find_repeats(table, min_words=50).collect():
        got[r.doc_id].update(range(r.start_word, r.end_word))
        assert r.end_word - r.start_word >= 50 and r.first_doc_id <= r.doc_id
    assert {d: sorted(got[d]) for d, _ in docs} == _by_windows(docs, 50)


def _covered(rows):
    got = defaultdict(set)
    for r in rows:
        got[r.doc_id].update(range(r.start_word, r.end_word))
    return {d: sorted(x) for d, x in got.items()}


def test_a_passage_that_stands_several_times_in_a_document(spark):
    rng = random.Random(3)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    docs = []
    for i in range(0, 60, 3):
        passage, paragraph = some(200), some(120)
        copied = paragraph + some(130) + paragraph + some(150) + paragraph + some(120)
        docs += [(i, some(30) + passage + some(40) + passage + some(20)), (i + 1, some(25) + passage + some(9) + copied), (i + 2, copied)]
    docs = [(d, " ".join(words)) for d, words in docs]
    got = _covered(find_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert {d: got.get(d, []) for d, _ in docs} == _by_windows(docs, 50)


def test_the_first_document_is_that_of_all_with_the_passage(spark):
    rng = random.Random(5)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    docs = []
    for group, n in enumerate((50, 51, 55, 60, 70, 90)):
        passage = some(n)
        docs += [(group * 1000 + i, " ".join(some(30) + passage + some(30))) for i in range(100)]
    rows = find_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert sorted((r.doc_id, r.first_doc_id) for r in rows) == [(d, d // 1000 * 1000) for d, _ in docs]


def test_touching_passages_name_their_own_first_documents(spark):
    a, b = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    docs = spark.createDataFrame([(1, a), (2, f"{a} {b}"), (3, b)], "doc_id long, text string")
    got = sorted((r.doc_id, r.start_word, r.end_word, r.first_doc_id) for r in find_repeats(docs).collect())
    assert got == [(1, 0, 60, 1), (2, 0, 60, 1), (2, 60, 120, 2), (3, 0, 60, 2)]


def test_partly_equal_passages_hide_no_whole_one(spark):
    rng = random.Random(6)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    docs = []
    for n in (50, 52, 55, 60, 64) * 6:
        passage = some(n)
        for part in [passage] * 3 + [passage[: rng.randrange(35, 50)] for _ in range(20)] + [passage[-rng.randrange(35, 50) :] for _ in range(20)]:
            docs.append((len(docs), " ".join(some(20) + part + some(20))))
    got = _covered(find_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert {d: got.get(d, []) for d, _ in docs} == _by_windows(docs, 50)


def test_a_passage_in_every_document_and_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(70))
    long = " ".join(f"x{i}" for i in range(50_000))
    rows = [(i, f"own{i} {passage} end{i}", 0) for i in range(300)] + [(900, None, 0), (901, "", 0), (None, passage, 0), (902, "short text", 0), (903, long, 0), (904, long + " z", 0), (903, long, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at int")
    got = {r.doc_id: (r.start_word, r.end_word) for r in find_repeats(docs).collect()}
    assert got == {i: (1, 71) for i in range(300)} | {903: (0, 50_000), 904: (0, 50_000)}
    assert find_repeats(docs.limit(0)).count() == 0
