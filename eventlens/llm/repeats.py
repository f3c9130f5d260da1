"""Find passages that documents share, by windows of words grouped at selected places.

Every window of words belongs to the place in it whose next words have the smallest hash.
That choice depends on the window alone, so equal windows have equal places.  Places whose
openings stand in one document only are dropped.  If all texts agree around a place, its
windows are shared as one; otherwise each of them is looked up by its own hash.  Spans of
one document that touch and have the same first copy are then joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.words import mixed, stretch_hashes, texts_in_chunks, window_hashes
from eventlens.sources.storage import job_dir

#: Words whose hash ranks a position, and positions of which the smallest is a window's place.
RANKED, AMONG = 8, 16


def _places(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each place with the starts of its first and last window of ``n`` words.

    ``firsts`` are the places of the texts' first words, and the end.
    """
    start = np.arange(max(0, len(words) - n + 1))
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    start = start[text[start] == text[start + n - 1]]
    if not len(start):
        return start, start, start
    ranks = window_hashes(words, RANKED)
    place, step = np.arange(len(ranks)), 1
    while step < AMONG:
        place = np.where(ranks[step:] < ranks[:-step], place[step:], place[:-step])
        ranks = np.minimum(ranks[step:], ranks[:-step])
        step *= 2
    place = place[start]
    new = np.flatnonzero(np.diff(place)) + 1
    return place[np.append(0, new)], start[np.append(0, new)], start[np.append(new - 1, -1)]


def _openings(docs: DataFrame, opening: int, n: int) -> DataFrame:
    """(doc_id, key, around, start, more) for every place.

    ``key`` is the hash of its first ``opening`` words and ``around`` that of all words in its
    windows, of which the first begins at ``start`` and ``more`` follow.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, words, firsts in texts_in_chunks(batch["text"].tolist()):
                place, start, last = _places(words, firsts, n)
                text = np.searchsorted(firsts, start, "right") - 1
                around = mixed(stretch_hashes(words, start, last + n) + (place - start).astype(np.uint64))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[part][text], "key": window_hashes(words, opening, place).view(np.int64),
                    "around": around.view(np.int64), "start": start - firsts[text], "more": last - start,
                })

    return docs.mapInPandas(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key long, around long, start long, more long")


def _windows(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, key, start) for the windows in ``runs``, each ``AMONG`` times its first start plus the number that follow."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, words, firsts in texts_in_chunks(batch["text"].tolist()):
                runs = batch["runs"].tolist()[part]
                text = np.repeat(np.arange(len(runs)), [len(x) for x in runs])
                start, more = np.divmod(np.concatenate(runs).astype(np.int64), AMONG)
                text, start = np.repeat(text, more + 1), np.repeat(start - np.cumsum(more + 1) + more + 1, more + 1)
                start += np.arange(len(start))
                whole = start + firsts[text] + n <= firsts[text + 1]  # rows that share an id may differ in length
                text, start = text[whole], start[whole]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[part][text],
                    "key": window_hashes(words, n, start + firsts[text]).view(np.int64), "start": start,
                })

    return docs.mapInPandas(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key long, start long")


def find_repeats(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that also stand in another document.

    Returns ``doc_id``, ``start_word``, ``end_word`` (exclusive) and ``first_doc_id``, the
    smallest id of all documents that share the passage, which may be the document's own: that
    copy is the one to keep.  Passages that touch are one row if they share that id, and rows
    of their own otherwise, which can overlap.  So when all rows that name another document go,
    every word of a passage remains in one of them.  Words are parted by white space and compared exactly.
    Texts that are NULL, empty or shorter have no passages; rows without an id are left out;
    rows with the same id count as one document; columns besides the two are ignored.
    """
    folder = job_dir(docs.sparkSession, "repeats")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    def shared(rows: DataFrame, name: str, *more: Column) -> DataFrame:
        """The keys that several documents have.  Written before a join, which can then split a key that many share."""
        keys = rows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), *more)
        return written(keys.where("first <> last").drop("last"), name)

    opening = min_words - AMONG + 1
    if opening < RANKED:
        raise ValueError(f"min_words must be at least {RANKED + AMONG - 1}")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    openings = written(_openings(docs, opening, min_words), "openings")
    alike = (F.min("around") == F.max("around")).alias("alike")
    places = written(openings.join(shared(openings, "shared_openings", alike), "key").drop("key", "around"), "places")
    runs = places.where("not alike").groupBy("doc_id").agg(F.collect_set(F.col("start") * AMONG + F.col("more")).alias("runs"))
    windows = written(_windows(docs.join(runs, "doc_id"), min_words), "windows")
    spans = places.where("alike").select("doc_id", "start", (F.col("start") + F.col("more") + min_words).alias("stop"), "first").unionByName(
        windows.join(shared(windows, "shared_windows"), "key").select("doc_id", "start", (F.col("start") + min_words).alias("stop"), "first")
    )
    in_order = Window.partitionBy("doc_id", "first").orderBy("start", "stop")
    apart = F.coalesce(F.col("start") > F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True)).cast("int")
    return (
        spans.withColumn("apart", apart)
        .withColumn("passage", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "first", "passage")
        .agg(F.min("start").alias("start_word"), F.max("stop").alias("end_word"))
        .select("doc_id", "start_word", "end_word", F.col("first").alias("first_doc_id"))
    )
