"""Find license names and short license notices in documents, small changes included.

A notice with at most k changed characters, cut into k + 1 pieces, keeps at least one
piece unchanged.  Plain substring search for the pieces locates candidates; bounded-error
matching around each then counts the edits and reports the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names that always count, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Openings of common notices, as lower-case words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "licensed under the gnu general public license version": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under a creative commons attribution": "cc",
    "licensed under cc by": "cc",
}
#: One changed character is allowed for this many characters of a notice.
CHARS_PER_EDIT = 10

_TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@cache
def _patterns():
    """For each notice: label, length, allowed edits, pieces with their places, finer pieces, and its matcher."""
    import regex

    out = []
    for notice, label in NOTICES.items():
        text = notice.encode()
        edits = len(text) // CHARS_PER_EDIT
        cut = lambda n: [(text[len(text) * i // n : len(text) * (i + 1) // n], len(text) * i // n) for i in range(n)]
        matcher = regex.compile(b"(?be)(?:" + regex.escape(text, literal_spaces=True) + b"){e<=%d}" % edits)
        out.append((label, len(text), edits, cut(edits + 1), [piece for piece, _ in cut(2 * edits + 2)], matcher))
    return out


def _places(text: bytes, phrase: bytes) -> Iterator[int]:
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


def scan(text: str | None) -> tuple[int, list, list]:
    """The number of words; the names as (label, start word); the notices as (label, start
    word, end word, edits, share of characters unchanged)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_WORDS).split()
    line = b" " + b" ".join(words) + b" "
    found = [(at, label) for name, label in NAMES.items() for at in _places(line, b" %s " % name.encode())]
    names, counted, before = [], 0, 0
    for at, label in sorted(found):
        before += line.count(b" ", counted, at)
        counted = at
        names.append((label, before))

    notices = []
    for label, length, edits, pieces, finer, matcher in _patterns():
        starts = sorted(at - offset for piece, offset in pieces for at in _places(line, piece))
        done = -1
        for start in starts:
            low, high = max(0, start - edits, done), min(len(line), start + length + edits)
            if start + edits < done or high - low < length - edits:
                continue
            around = line[low:high]
            if sum(piece in around for piece in finer) < edits + 2:  # so many of twice the pieces stay unchanged
                continue
            if match := matcher.search(line, low, high):
                first, last = line.count(b" ", 0, match.start() + 1) - 1, line.count(b" ", 0, match.end() - 1)
                wrong = sum(match.fuzzy_counts)
                notices.append((label, first, last, wrong, 1 - wrong / length))
                done = match.end()
    return len(words), names, notices


def license_marks(text: Column) -> Column:
    """A struct of ``n_words``, ``names`` and ``notices`` for every text."""

    @F.pandas_udf(
        "n_words long, names array<struct<label: string, start_word: long>>, "
        "notices array<struct<label: string, start_word: long, end_word: long, edits: long, likeness: double>>"
    )
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([scan(t) for t in batch], columns=["n_words", "names", "notices"])

    return search(text)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``names`` and ``notices`` for every row of ``docs``.

    Words are letters and digits in lower case; word numbers start from zero and ends are
    exclusive.  Empty and NULL texts have no words and no finds.  Rows are scanned one by
    one, repeated or not; columns besides ``doc_id`` and ``text`` are ignored.
    """
    return docs.select("doc_id", license_marks(F.col("text")).alias("m")).select("doc_id", "m.*")
