"""Likeness scores: exact counts, proper probabilities, and held-out accuracy."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from eventlens.llm.lm import BACKOFF, ORDER, count_ngrams, score_likeness


def test_counts_are_those_of_all_texts(spark):
    texts = [("abcabc", True), ("ABC", None), ("é", True), (None, True), ("", False)] * 3
    rows = count_ngrams(spark.createDataFrame(texts, "text string, is_target boolean").repartition(4)).collect()
    assert (sum(r.corpus for r in rows), sum(r.target for r in rows)) == (33, 24)
    for n in range(ORDER):
        same = [r for r in rows if r.gram.to_bytes(ORDER, "big").endswith(b"abcabc"[5 - n :])]
        # "c", "bc" and "abc" stand three times in both texts, longer ones once
        assert (sum(r.corpus for r in same), sum(r.target for r in same)) == ((9, 6) if n < 3 else (3, 3))


def test_scores_stay_exact_with_millions_of_ngrams(spark):
    rng = random.Random(9)
    docs = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=10_000))) for i in range(150)]
    models = [Counter(), Counter()]
    for i, text in docs:
        text = "\0" * (ORDER - 1) + text
        grams = Counter(text[k : k + n] for n in range(1, ORDER + 1) for k in range(ORDER - n, len(text) - n + 1))
        for model in models[: 1 + (i < 50)]:
            model.update(grams)
    assert len(models[0]) > 1 << 20
    followed = [Counter() for _ in models]
    for model, contexts in zip(models, followed):
        for gram, n in model.items():
            contexts[gram[:-1]] += n

    def loss(text, model, contexts):
        text, bits = "\0" * (ORDER - 1) + text, 0
        for end in range(ORDER, len(text) + 1):
            p = 1 / 256
            for n in range(1, ORDER + 1):
                gram = text[end - n : end]
                p = (model[gram] + BACKOFF * p) / (contexts[gram[:-1]] + BACKOFF)
            bits -= math.log2(p)
        return bits / (len(text) - ORDER + 1)

    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r for r in score_likeness(table, table.where("doc_id < 50")).collect()}
    for i in (0, 49, 50, 149):
        wanted = [loss(docs[i][1], *model) for model in zip(models, followed)]
        assert [got[i].corpus_loss, got[i].target_loss] == pytest.approx(wanted, rel=1e-5)


def test_held_out_documents_are_told_apart(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    scored = score_likeness(docs, labels.where("quality = 1 and doc_id % 2 = 0"))
    rows = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").where("n_bytes >= 300").select("score", "quality").toPandas()
    good, bad = (rows["score"][rows["quality"] == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None]).mean() > 0.85


def test_odd_rows(spark):
    rows = [(1, "some text", 0), (1, "some text", 0), (2, None, 0), (None, "x", 0), (3, "", 0), (4, "long text " * 50_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = score_likeness(docs, docs.where("doc_id < 3")).collect()
    assert len(got) == len(rows) and all((r.score is None) == (r.n_bytes == 0) for r in got)
    assert all(r.corpus_loss >= 0 and np.isfinite(r.target_loss) for r in got if r.n_bytes)
    assert score_likeness(docs.limit(0), docs).count() == 0
    assert all(r.target_loss is None or r.target_loss > 0 for r in score_likeness(docs, docs.limit(0)).collect())
