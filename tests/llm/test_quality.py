"""Repetition metrics against counting substrings word by word."""

import random
from collections import Counter

from eventlens.llm.quality import COUNTS, NGRAM_LIMITS, SHARES, keep_good, measure, score_quality

SPACE = " \t\n\x0b\x0c\r"


def _by_hand(text):
    text = text or ""
    for c in SPACE[1:]:
        spaced = text.replace(c, " ") if c == SPACE[1] else spaced.replace(c, " ")
    words = [w for w in spaced.split(" ") if w]

    def inside(n):
        windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(windows)
        return {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(n)}

    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    size = lambda x: len(x.encode())
    total = sum(map(len, words))
    return (
        len(words), total, sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside(3)),
        1 - sum(map(size, set(lines))) / sum(map(size, lines)) if lines else 0.0,
        *(sum(len(words[i]) for i in inside(n)) / total if total else 0.0 for n in NGRAM_LIMITS),
    )


def test_metrics_equal_those_counted_by_hand():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "é é é é\né é é é", "x\x0by\x1cz\xa0w #*$%&|<>"]
    for vocabulary in (2, 5, 40):
        for n in (4, 12, 80, 300):
            texts.append("".join(rng.choice(["ab", "é", "日本", "#"]) * (1 + rng.randrange(vocabulary)) + rng.choice(" \n\t ") for _ in range(n)))
    for text in texts:
        assert [round(x, 9) for x in measure(text)] == [round(x, 9) for x in _by_hand(text)], text


def test_repetitive_short_and_symbol_heavy_texts_go(spark):
    rng = random.Random(1)
    good = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(200))
    texts = [good, None, "", "too short", "same words again " * 90, (good[:120] + "\n") * 9, good.replace(" ", "$$$ "), good]
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, _metrics string")
    scored = score_quality(docs)
    assert scored.columns == ["doc_id", *COUNTS, *SHARES, "base_failed", "kept"]
    assert [r.kept for r in scored.collect()] == [True] + 6 * [False] + [True]
    assert not scored.where("kept and base_failed").count()
    kept = keep_good(docs)
    assert kept.columns == docs.columns and [r.text for r in kept.collect()] == [good, good]
    assert keep_good(docs.limit(0)).count() == score_quality(docs.limit(0)).count() == 0


def test_labelled_documents_are_told_apart(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    rows = score_quality(docs).join(labels, "doc_id").where("n_words >= 50").select("kept", "quality").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) >= 0.98 * len(rows)
