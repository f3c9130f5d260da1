"""License search against a word-by-word search and against notices with made-up changes."""

import random
import re

from eventlens.llm.licenses import CHARS_PER_EDIT, NAMES, NOTICES, find_licenses, scan


def _by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    names = [(NAMES[" ".join(words[i : i + n])], i) for i in range(len(words)) for n in (2, 3) if i + n <= len(words) and " ".join(words[i : i + n]) in NAMES]
    return len(words), names


def test_names_equal_a_word_by_word_search():
    rng = random.Random(6)
    parts = ["MIT", "mit", "License", "license", "Apache", "General", "public", "GNU", "é", "ÉÀ", "x1"]
    texts = [None, "", "MIT\nLicense.", "mit licenses", "submit license", "general-public license mit license license"]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(400)) for _ in range(20)]
    for text in texts:
        assert scan(text)[:2] == _by_hand(text)


def test_notices_with_few_edits_are_found_where_they_stand():
    rng = random.Random(8)
    around = "The quick brown fox jumps over it. " * 9
    before = len(around.split())
    for notice, label in NOTICES.items():
        for edits in range(len(notice) // CHARS_PER_EDIT + 1):
            text = list(notice)
            for at in rng.sample([i for i, c in enumerate(notice) if c != " " and 0 < i < len(notice) - 1], edits):
                text[at] = "q"
            found = [n for n in scan(around + "".join(text).title() + ". " + around)[2] if n[0] == label and n[3] <= edits]
            assert found and abs(found[0][1] - before) <= 1, (notice, edits)
    assert scan(around * 20)[2] == []
    assert scan("permission is hereby denied, and no copies of this software are free of charge")[2] == []


def test_odd_rows(spark):
    long = "Word mit license. " * 40_000
    docs = spark.createDataFrame([(1, None, 0), (None, "", 0), (2, long, 0), (2, long, 0)], "doc_id long, text string, names int")
    got = [(r.doc_id, r.n_words, len(r.names), r.notices) for r in find_licenses(docs).collect()]
    assert got == [(1, 0, 0, []), (None, 0, 0, []), (2, 120_000, 40_000, []), (2, 120_000, 40_000, [])]
    assert find_licenses(docs.limit(0)).count() == 0
