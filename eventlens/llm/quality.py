"""Quality rules that measure how much of a document repeats itself.

Rolling hashes find the n-grams that occur more than once, for several n.  What counts is
the share of characters inside them, so one long repeated passage weighs more than many
repeated function words.  The same is measured for repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from eventlens.llm.words import SPACES, covered, repeated, window_hashes, word_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: n-gram length and the largest share of characters that repeated n-grams of it may cover.
NGRAM_LIMITS = {5: 0.30, 7: 0.25, 10: 0.20}
#: The largest share of characters in lines that repeat an earlier line.
LINE_LIMIT = 0.30
#: The largest number of symbols per word.
SYMBOL_LIMIT = 0.20
MIN_WORDS = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["dup_line_share", *(f"dup_{n}gram_share" for n in NGRAM_LIMITS)]
METRICS = StructType([StructField(n, LongType()) for n in COUNTS] + [StructField(n, DoubleType()) for n in SHARES])


def measure(text: str | None) -> tuple:
    """The metrics of one text, in the order of ``METRICS``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, np.uint8)
    starts, ends, words = word_hashes(data)
    n = len(words)
    # Code points before each byte, without white space: every byte but UTF-8 continuations.
    points = np.concatenate(([0], np.cumsum(((raw & 0xC0) != 0x80) & ~SPACES[raw])))
    chars = points[ends] - points[starts]
    total = int(chars.sum())

    lines = [line for line in data.split(b"\n") if line.strip()]
    once = set(lines)
    lengths = sum(map(len, lines))

    inside = {}
    for size in (3, *NGRAM_LIMITS):  # a repeated n-gram repeats its shorter ones, so none means none from here on
        twice = repeated(window_hashes(words, size))
        if not twice.any():
            break
        inside[size] = covered(twice, size, n)
    return (
        n, total, int(SYMBOLS[raw].sum()), len(lines) - len(once),
        int(inside[3].sum()) if 3 in inside else 0,
        1 - sum(map(len, once)) / lengths if lengths else 0.0,
        *(float(chars[inside[size]].sum()) / total if size in inside else 0.0 for size in NGRAM_LIMITS),
    )


@F.pandas_udf(METRICS)
def quality_metrics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The repetition metrics of each text; a NULL text counts as empty."""
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=COUNTS + SHARES)


def fails_base_rules(m: Column) -> Column:
    """Too short, or more than half of the words lie in repeated three-word windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def passes(m: Column) -> Column:
    """The verdict over all rules for a column of metrics."""
    good = ~fails_base_rules(m) & (m["dup_line_share"] <= LINE_LIMIT) & (m["n_symbols"] <= SYMBOL_LIMIT * m["n_words"])
    for size, limit in NGRAM_LIMITS.items():
        good = good & (m[f"dup_{size}gram_share"] <= limit)
    return good


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, every metric, ``base_failed`` and ``kept``: one row per row of ``docs``.

    Other columns are ignored; rows that repeat an id are judged one by one; an empty or
    NULL text has zero words and is not kept.
    """
    scored = docs.select("doc_id", quality_metrics("text").alias("m"))
    return scored.select("doc_id", "m.*", fails_base_rules(F.col("m")).alias("base_failed"), passes(F.col("m")).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns unchanged."""
    name = "_metrics"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, quality_metrics("text")).where(passes(F.col(name))).drop(name)
