"""Packing against the tokenizer itself, by putting the sequences back together."""

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from eventlens.llm.jobs import tokenizer_file
from eventlens.llm.packing import OpenSequences, WordEncoder, pack_documents


def _ids(data):
    return [int.from_bytes(data[i : i + 4], "little") for i in range(0, len(data), 4)]


def test_word_by_word_ids_equal_those_of_whole_texts(spark, data_dir):
    """Made-up texts with contractions, marks, special tokens and other scripts; then real tables."""
    texts = [
        "don't. x'. they'll've 's 's' I'M it'S'", "a<|endoftext|>b <|startoftext|>", "İstanbul ΣΑΣ ß. ǅ… ﬁ ª º. ²x",
        "\x0bab\x0b c\x0bd ab\xa0cd été.", "a\tb\r\nc  d 12.5 12. ©. … .", "naïve-co-op a.b.c !!?", "",
    ]
    texts += [r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    whole = Tokenizer.from_file(tokenizer_file()).encode_batch(texts, add_special_tokens=False)
    assert [_ids(x) for x in encoder.encode(texts)] == [x.ids for x in whole]
    assert [_ids(x) for x in encoder.encode(texts)] == [x.ids for x in whole]


@pytest.mark.parametrize("limit", [1, 5, 1000])
def test_pieces_never_overlap_and_few_sequences_stay_open(limit):
    rng = random.Random(limit)
    sequences, used = OpenSequences(100, limit), defaultdict(int)
    for _ in range(3000):
        length = rng.choice([1, 7, 30, 61, 100])
        sequence, offset = sequences.place(length)
        assert used[sequence] == offset and offset + length <= 100
        used[sequence] += length
        assert sequences.open <= limit and sequences.open == sum(map(len, sequences.by_room.values()))
    assert len(used) == sequences.started


def test_best_fit_takes_the_fullest_that_has_room():
    sequences = OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 3, 4, 9, 8, 2)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0), (3, 8)]


def test_round_trip(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 5000), (None, "no id")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(odd).selectExpr("*", "'x' as piece")
    rows = pack_documents(docs, tokenizer_file()).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.token_ids) == 4 * r.length and r.length <= 2048
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.piece, r.start, r.token_ids))
    for parts in sequences.values():
        ends = [0] + [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for r in docs.collect():
        parts = sorted(texts[r.doc_id])
        assert [s for _, s, _ in parts] == [2048 * i for i in range(len(parts))]
        assert _ids(b"".join(x for *_, x in parts)) == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 2048 + os.cpu_count()
    assert pack_documents(docs.limit(0), tokenizer_file()).count() == 0
