"""Remove words of repeated passages, found through count-min sketches.

Every window of words belongs to the place in it whose next words have the smallest hash.
That choice depends on the window alone, so a window cannot be more frequent than the words
at its place.  A first pass counts those in one small sketch for each partition; their sum
never underestimates.  A second pass groups only places that the sketch takes for repeated:
exactly, and with all the words around them, so that copies of a long text meet as few rows.
Where texts agree at a place but not around it, a third pass groups its windows one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bits import bit_array, is_set, slot
from eventlens.llm.words import mixed, stretch_hashes, texts_in_chunks, window_hashes
from eventlens.sources.storage import job_dir

#: The sketch has two rows of 2 ** 27 counters.  They reach the tasks as bits: counted more than once or not.
COUNTER_BITS = 27
#: A partition's sketch is handed on when it has seen so many places.
_FLUSH = 4_000_000


def _smallest(ranks: np.ndarray, among: int) -> np.ndarray:
    """The position of the smallest of every ``among`` consecutive ranks, the first of equal ones."""
    at, width = np.arange(len(ranks)), 1
    while width < among and len(at):
        step = min(width, among - width)
        left, right = at[:-step], at[step:]
        at, width = np.where(ranks[right] < ranks[left], right, left), width + step
    return at


def _places(words: np.ndarray, firsts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The places of all texts: hash, word, and the first and last window that belong to it.

    ``firsts`` are the texts' first words, and the end; a window is named by its first word.
    """
    opening = window // 2
    ranks = window_hashes(words, opening)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    start = np.arange(max(0, len(words) - window + 1))
    start = start[text[start] == text[start + window - 1]]
    if not len(start):
        return ranks[:0], start, start, start
    place = _smallest(ranks, window - opening + 1)[start]
    new = np.flatnonzero((np.diff(place) != 0) | (np.diff(start) != 1)) + 1
    place, first, last = place[np.append(0, new)], start[np.append(0, new)], start[np.append(new - 1, -1)]
    return ranks[place], place, first, last


def _slots(keys: np.ndarray) -> np.ndarray:
    """Each key's counter in both rows of the sketch, one after the other."""
    return np.concatenate([slot(keys, COUNTER_BITS), slot(mixed(keys), COUNTER_BITS) + (1 << COUNTER_BITS)])


def _seen(array: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True where both counters say that a key may have come more than once."""
    one, other = np.split(is_set(array, _slots(keys)), 2)
    return one & other


def _counters(docs: DataFrame, window: int) -> DataFrame:
    """The sketch of every partition: its counters that are not zero; above 2 they say 2."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, n = [], 0

        def counted() -> pd.DataFrame:
            slots, times = np.unique(np.concatenate(kept), return_counts=True)
            return pd.DataFrame({"slot": slots, "times": np.minimum(times, 2).astype(np.int8)})

        for batch in batches:
            for _, words, firsts in texts_in_chunks(batch["text"].tolist()):
                kept.append(_slots(_places(words, firsts, window)[0]).astype(np.int32))
                n += len(kept[-1])
                if n > _FLUSH:
                    yield counted()
                    kept, n = [], 0
        if n:
            yield counted()

    return docs.select("text").mapInPandas(sketch, "slot int, times byte")


def _first(text: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    """True for the first of the equal hashes in each text."""
    order = np.lexsort((*hashes, text))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for column in (text, *hashes):
        new[1:] |= np.diff(column[order]) != 0
    first = np.zeros(len(order), bool)
    first[order] = new
    return first


def _owned(ids: np.ndarray, around: np.ndarray) -> np.ndarray:
    """A hash of words in a certain document."""
    return mixed(pd.util.hash_array(ids) ^ around.view(np.uint64))


def _rows(docs: DataFrame, columns: str, cut: Callable[..., dict], window: int) -> DataFrame:
    """What ``cut`` makes of the places in each chunk of texts, with the ``doc_id`` and words counted from the text's first.

    ``cut`` takes all words, the ``doc_id`` and text of each place, and what ``_places`` returns.  Of
    the columns that it returns, ``start`` is a word that belongs to the text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, words, firsts in texts_in_chunks(batch["text"].tolist()):
                keys, place, first, last = _places(words, firsts, window)
                ids, text_of = batch["doc_id"].to_numpy()[part], lambda start: np.searchsorted(firsts, start, "right") - 1
                rows = cut(words, ids, text_of, keys, place, first, last)
                text = text_of(rows["start"])
                yield pd.DataFrame({"doc_id": ids[text], **rows, "start": rows["start"] - firsts[text]})

    return docs.mapInPandas(run, f"doc_id {kind}, start int, {columns}")


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without the words in ``spans`` (start and stop of each)."""
    for batch in batches:
        done = []
        for text, spans in zip(batch["text"], batch["spans"]):
            words, kept, at = (text or "").encode("utf-8", "surrogatepass").split(), [], 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans) if spans is not None else ():
                kept += words[at:start]
                at = max(at, stop)
            kept += words[at:]
            done.append((b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
        yield pd.DataFrame(done, columns=["text", "n_words", "n_removed"]).assign(doc_id=batch["doc_id"].to_numpy())


def remove_repeated(docs: DataFrame, *, window: int = 20) -> DataFrame:
    """Every document without the words of windows that stand earlier too.

    A window is ``window`` consecutive words of a document.  It stands earlier if the same words
    start in a document with a smaller ``doc_id``, or further up in the same one.  All windows are
    judged on the texts as given.  Returns ``doc_id``, ``text`` (the words left, with one space
    between them), ``n_words`` before and ``n_removed``.  Words are parted by ASCII white space and
    compared exactly; a NULL or empty text has none.  Rows that share an id are taken for versions of
    one document: words removed in one are removed at the same place in all.  Rows without an id
    are left out, other columns too.
    """
    if window < 4:
        raise ValueError("window must be at least 4")
    spark = docs.sparkSession
    folder = job_dir(spark, "repeated-words")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def later(rows: DataFrame, keys: list[str], name: str) -> tuple[DataFrame, DataFrame]:
        """The groups of equal rows with their smallest document, and the rows of all others."""
        groups = rows.where("first").groupBy(*keys).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        groups = written(groups, name)
        copies = rows.where("first").join(groups.where("owner < last"), keys).where(F.col("doc_id") > F.col("owner"))
        return groups, copies.select(rows.columns).unionByName(rows.where("not first"))

    docs = docs.select("doc_id", "text").where("doc_id is not null")
    often = _counters(docs, window).groupBy("slot").agg(F.sum("times").alias("times")).where("times > 1")
    repeated = spark.sparkContext.broadcast(bit_array(often, COUNTER_BITS + 1))

    def places(words, ids, text_of, keys, place, first, last) -> dict:
        keep = _seen(repeated.value, keys)
        keys, place, first, last = keys[keep], place[keep], first[keep], last[keep]
        around = mixed(stretch_hashes(words, first, last + window) + (place - first).astype(np.uint64))
        return {
            "start": first, "more": last - first, "key": keys.view(np.int64), "around": around.view(np.int64),
            "first": _first(text_of(first), around),
        }

    found = written(_rows(docs, "more int, key long, around long, first boolean", places, window), "places")
    groups, copies = later(found, ["key", "around"], "surroundings")
    spans = copies.select("doc_id", "start", (F.col("start") + F.col("more") + window).alias("stop"))

    # Where the words around a place differ, those of one document each are compared window by window.
    unlike = groups.join(groups.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key").select("owner", "around")
    owned = unlike.mapInPandas(
        lambda batches: (pd.DataFrame({"slot": slot(_owned(b["owner"].to_numpy(), b["around"].to_numpy()), COUNTER_BITS)}) for b in batches), "slot long"
    )
    differing = spark.sparkContext.broadcast(bit_array(owned, COUNTER_BITS))

    def windows(words, ids, text_of, keys, place, first, last) -> dict:
        around = mixed(stretch_hashes(words, first, last + window) + (place - first).astype(np.uint64))
        keep = np.flatnonzero(is_set(differing.value, slot(_owned(ids[text_of(first)], around), COUNTER_BITS)))
        keep = keep[_first(text_of(first[keep]), around[keep])]
        first, n = first[keep], (last - first)[keep] + 1
        start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        hashes = window_hashes(words, window, start)
        return {"start": start, "words": hashes.view(np.int64), "first": _first(text_of(start), hashes)}

    single = written(_rows(docs, "words long, first boolean", windows, window), "windows")
    spans = spans.unionByName(later(single, ["words"], "firsts")[1].select("doc_id", "start", (F.col("start") + window).alias("stop")))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "doc_id", "left").mapInPandas(_without, f"doc_id {kind}, text string, n_words long, n_removed long")
