"""Rank documents for query texts by their words, through compressed grids of impacts.

What a word adds to a document's score does not depend on the query, so it is stored in a
grid: one row for every word of the queries, one column for every document.  Each batch of
documents has a grid of its own, kept as a quadtree (a K2-treap): cells without a word are
not stored, and every other cell knows the largest impact inside it.  A query goes down the
rows of its words together, over ever smaller ranges of documents, the most promising
first, and leaves out the ranges that cannot reach its best documents so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.bits import bit_array, is_set, slot
from eventlens.llm.words import NON_WORD, texts_in_chunks
from eventlens.sources.storage import job_dir

#: Bits of the array by which tasks tell words that no query has, and query words searched for at once.
WORD_BITS, WORDS_AT_ONCE = 24, 1_000_000
#: Impacts in one grid, cells that a query looks at in one step, and digits after the point of a weight.
GRID_IMPACTS, STEP_CELLS, MILLI = 3_000_000, 1 << 16, 1000


def _counted(rows: DataFrame, known: np.ndarray | None, columns: list[str]) -> DataFrame:
    """``columns`` with each text's number of words, and its distinct words (as hashes) with their counts.

    Only words in ``known`` are listed, if it is given.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, words, firsts in texts_in_chunks(batch["text"].tolist(), between=NON_WORD, lower=True):
                text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
                if known is not None:
                    keep = is_set(known, slot(words, WORD_BITS))
                    words, text = words[keep], text[keep]
                order = np.lexsort((words, text))
                words, text = words[order], text[order]
                new = np.flatnonzero(np.append(True, (np.diff(words) != 0) | (np.diff(text) != 0))[: len(words)])
                cuts = np.searchsorted(text[new], np.arange(1, len(firsts) - 1))
                yield batch.iloc[part][columns].assign(
                    n_words=np.diff(firsts), words=np.split(words[new].view(np.int64), cuts),
                    counts=np.split(np.diff(np.append(new, len(words))), cuts),
                )

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in columns]
    return rows.mapInPandas(count, ", ".join([*kinds, "n_words long, words array<long>, counts array<long>"]))


def _interleaved(row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The bits of both in turns, so that the cells of each square follow one another."""
    code = np.zeros(len(row), np.int64)
    for bit in range(max(int(row.max()), int(column.max())).bit_length()):
        code |= (row >> bit & 1) << (2 * bit + 1) | (column >> bit & 1) << (2 * bit)
    return code


class _Grid:
    """Impacts of words (rows) in documents (columns) as a quadtree; cell 0 stands for all empty ones."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray, n_rows: int) -> None:
        code = _interleaved(row, column)
        order = np.argsort(code)
        code, most = code[order], impact[order]
        self.height, first, tops, inner = 0, 1, [np.zeros(1, np.int64), most], [np.zeros((1 + len(most), 4), np.int32)]
        while n_rows > 1 << self.height or len(code) > 1 or code[0]:
            starts = np.flatnonzero(np.append(True, np.diff(code >> 2) != 0))
            parts = np.zeros((len(starts), 4), np.int32)
            parts[np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(code)))), code & 3] = first + np.arange(len(code))
            first += len(code)
            code, most = code[starts] >> 2, np.maximum.reduceat(most, starts)
            tops.append(most)
            inner.append(parts)
            self.height += 1
        self.top, self.parts, self.root = np.concatenate(tops), np.concatenate(inner), first

    def best(self, rows: np.ndarray, times: np.ndarray, least: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of all that may be among the ``wanted`` best, none below ``least``."""
        cells, level = np.full((1, len(rows)), self.root), np.array([self.height])
        column, bound = np.zeros(1, np.int64), self.top[cells] @ times
        found, scores, step = [column[:0]], [bound[:0]], max(1, STEP_CELLS // len(rows))
        while len(bound):
            if len(bound) > step:
                order = np.argpartition(-bound, step)
                now, rest = order[:step], order[step:]
            else:
                now, rest = np.arange(len(bound)), slice(0, 0)
            down = level[now] - 1
            done = down < 0
            if done.any():
                found.append(column[now[done]])
                scores.append(bound[now[done]])
                best = np.concatenate(scores)
                if len(best) >= wanted:
                    least = max(least, -np.partition(-best, wanted - 1)[wanted - 1])
                now, down = now[~done], down[~done]
            half = (rows >> down[:, None] & 1) * 2
            parts = np.concatenate([self.parts[cells[now], half], self.parts[cells[now], half + 1]])
            cells = np.concatenate([cells[rest], parts])
            level = np.concatenate([level[rest], down, down])
            column = np.concatenate([column[rest], column[now] * 2, column[now] * 2 + 1])
            bound = np.concatenate([bound[rest], self.top[parts] @ times])
            keep = bound >= max(least, 1)
            cells, level, column, bound = cells[keep], level[keep], column[keep], bound[keep]
        return np.concatenate(found), np.concatenate(scores)


def _search(index: DataFrame, queries: pd.DataFrame, n_docs: int, n_words: int, top: int, kind: str) -> DataFrame:
    """The best documents of each partition for every query: ``item``, ``doc_id``, ``score``.

    ``queries`` has a row for every distinct word of an item: ``item``, ``word``, ``times``, ``weight``.
    """
    # Words of like weight lie side by side, so that a cell's largest impact says more about each of them.
    words = queries[["word", "weight"]].drop_duplicates().sort_values(["weight", "word"], ignore_index=True)
    row_of = pd.Series(words.index, words["word"])
    items = [(i, row_of[q["word"]].to_numpy(), q["times"].to_numpy()) for i, q in queries.groupby("item")]
    weight, by_word = words["weight"].to_numpy(), row_of.sort_index()
    known, rows = by_word.index.to_numpy(), by_word.to_numpy()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for i, _, _ in items}
        for batch in batches:
            for _, part in batch.groupby(np.cumsum(batch["words"].map(len).to_numpy()) // GRID_IMPACTS):
                word, times = np.concatenate(part["words"].tolist()), np.concatenate(part["counts"].tolist())
                column = np.repeat(np.arange(len(part)), part["words"].map(len))
                at = np.minimum(np.searchsorted(known, word), len(known) - 1)
                keep = known[at] == word
                row, column, times = rows[at[keep]], column[keep], times[keep]
                if not len(row):
                    continue
                length = 75 + 25 * part["n_words"].to_numpy() * n_docs // n_words
                grid = _Grid(row, column, weight[row] * (10**9 * times // (1000 * times + 12 * length[column])), len(words))
                ids = part["doc_id"].to_numpy()
                for i, item_rows, item_times in items:
                    docs, scores = best[i]
                    least = scores[-1] if len(scores) == top else 1
                    columns, more = grid.best(item_rows, item_times, least, top)
                    docs, scores = np.append(docs, ids[columns]), np.append(scores, more)
                    order = np.lexsort((docs, -scores))[:top]
                    best[i] = docs[order], scores[order]
        for i, (docs, scores) in best.items():
            if len(docs):
                yield pd.DataFrame({"item": i, "doc_id": docs, "score": scores})

    return index.mapInPandas(search, f"item long, doc_id {kind}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, *, top: int = 20) -> DataFrame:
    """The ``top`` documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Words are runs of letters, digits and all characters beyond ASCII; only A-Z and a-z are the
    same.  A word weighs the more the fewer documents have it.  It adds to a score by how often the
    document has it, less in long documents, and as many times as the item has it.  The score is
    a whole number; documents with equal ones are ranked by ``doc_id``, and those with none left out.

    A NULL or empty text has no words.  Documents without an id are left out; of several with the same
    id each is ranked.  Items that share an ``item_id``, or have none, are one item with all their words.
    Other columns are ignored; without documents or items there are no rows.  ``doc_id`` is a whole number.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "search")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def by_word(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.explode(F.arrays_zip("words", "counts")).alias("at")).select("*", F.col("at.words").alias("word"))

    asked = by_word(_counted(items, None, ["item_id"])).groupBy("item_id", "word").agg(F.sum("at.counts").alias("times"))
    asked = written(asked, "asked")
    known = bit_array(asked.select(F.shiftrightunsigned("word", 64 - WORD_BITS).alias("slot")), WORD_BITS)
    docs = docs.select(F.col("doc_id"), "text").where("doc_id is not null")
    index = written(_counted(docs, known, ["doc_id"]), "index")

    n_docs, n_words = index.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    spread = by_word(index.select("words", "counts")).groupBy("word").agg(F.count("*").alias("n"))
    weight = F.floor(MILLI * F.log((2.0 * n_docs + 2) / (2 * F.col("n") + 1)))
    numbered = written(asked.select("item_id").distinct(), "items").withColumn("item", F.monotonically_increasing_id())
    queries = asked.join(spread.select("word", weight.alias("weight")), "word").join(numbered, asked["item_id"].eqNullSafe(numbered["item_id"]))
    queries = written(queries.select("item", "word", "times", "weight"), "queries")

    # A block of items is searched for in all documents, and its answers are written before the next.
    blocks = queries.count() // WORDS_AT_ONCE + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toPandas()
        found = _search(index, some, n_docs, n_words, top, kind) if len(some) else spark.createDataFrame([], f"item long, doc_id {kind}, score long")
        found.write.mode("append").parquet(f"{folder}/found")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = spark.read.parquet(f"{folder}/found").withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(numbered, "item").select("item_id", "rank", "doc_id", "score")
