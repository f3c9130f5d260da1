"""Find benchmark items in documents, word edits included.

An item that may have n edited words is cut into n + 1 pieces.  However the edits lie, one
piece at least stays whole, so every place that can hold the item has a piece of it.  Each
such place is then decided by its exact edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from eventlens.llm.words import NON_WORD, window_hashes, word_hashes

#: Shorter items stand in many harmless texts, so they count only where they are the whole text.
FEWEST_WORDS = 5


def fitting_distance(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any stretch of ``words``, and that stretch's end."""
    column = np.arange(len(words) + 1)
    costs = np.zeros(len(words) + 1, np.int64)
    for i, word in enumerate(item, 1):
        best = np.minimum(costs + 1, np.concatenate(([i], costs[:-1] + (words != word))))
        costs = np.minimum.accumulate(best - column) + column
    end = int(costs.argmin())
    return int(costs[end]), end


class ItemFinder:
    """Finds a set of items in any number of texts."""

    def __init__(self, items: list[str | None], max_edited: float):
        self.items = [word_hashes((t or "").encode("utf-8", "surrogatepass").lower(), NON_WORD)[2] for t in items]
        self.edits = [min(int(max_edited * len(x)), len(x) - 1) if len(x) >= FEWEST_WORDS else 0 for x in self.items]
        self.members = [set(x.tolist()) for x in self.items]
        pieces = defaultdict(list)
        for i, words in enumerate(self.items):
            cuts = np.arange(self.edits[i] + 2) * len(words) // (self.edits[i] + 1)
            for first, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if end > first:
                    pieces[end - first].append((int(window_hashes(words[first:end], end - first)[0]), i, first))
        self.pieces = []
        for n, rows in sorted(pieces.items()):
            keys, item, first = (np.array(x, kind) for x, kind in zip(zip(*sorted(rows)), (np.uint64, np.int64, np.int64)))
            known = np.zeros(1 << 20, bool)
            known[keys & np.uint64(len(known) - 1)] = True
            self.pieces.append((n, known, keys, item, first))

    def _places(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, place and presumed start of the item for every piece in the texts, by item and place."""
        found = [np.zeros((3, 0), np.int64)]
        for n, known, keys, item, first in self.pieces:
            hashes = window_hashes(words, n)
            at = np.flatnonzero(known[hashes & np.uint64(len(known) - 1)])
            low, high = (np.searchsorted(keys, hashes[at], side) for side in ("left", "right"))
            whole = (high > low) & (np.searchsorted(firsts, at, "right") == np.searchsorted(firsts, at + n - 1, "right"))
            at, low, owners = at[whole], low[whole], (high - low)[whole]
            at = np.repeat(at, owners)
            k = np.repeat(low - np.cumsum(owners) + owners, owners) + np.arange(len(at))
            found.append(np.stack((item[k], at, at - first[k])))
        item, at, start = np.concatenate(found, axis=1)
        order = np.lexsort((at, item))
        return item[order], at[order], start[order]

    def find(self, words: np.ndarray, firsts: np.ndarray) -> dict[int, list[tuple[int, int, int, int]]]:
        """By text: (item, start word, end word, edits).  ``firsts`` are the texts' first words and the end."""
        found = defaultdict(list)
        items, places, starts = self._places(words, firsts)
        for i in np.unique(items).tolist():
            item, edits, members = self.items[i], self.edits[i], self.members[i]
            mine = slice(*np.searchsorted(items, [i, i + 1]))
            at, start = places[mine], starts[mine]
            text = np.searchsorted(firsts, at, "right") - 1
            if len(item) < FEWEST_WORDS:
                alone = np.diff(firsts)[text] == len(item)
                at, start, text = at[alone], start[alone], text[alone]
            low, high = np.maximum(firsts[text], start - edits), np.minimum(firsts[text + 1], start + len(item) + edits)
            done, failed = 0, None
            for k in range(len(at)):
                begin, end = max(done, int(low[k])), int(high[k])
                if at[k] < done or (begin, end) == failed:
                    continue
                stretch = words[begin:end]
                if len(members.intersection(stretch.tolist())) < len(members) - edits:
                    continue
                distance, end = fitting_distance(item, stretch)
                if distance > edits:
                    failed = begin, int(high[k])
                    continue
                back = fitting_distance(item[::-1], stretch[:end][::-1])[1]
                done = begin + end
                found[int(text[k])].append((i, int(done - back - firsts[text[k]]), int(done - firsts[text[k]]), distance))
        return found


def _item_blocks(items: DataFrame, size: int) -> Iterator[list]:
    """The items in blocks of about ``size``, so that no more than one is held at a time."""
    blocks = max(1, -(-items.count() // size))
    for k in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select("item_id", "text").collect()


def found_items(text: Column, items: list, item_type, *, max_edited: float) -> Column:
    """An array of (item_id, start_word, end_word, edits) for every text."""
    place = StructType([StructField("item_id", item_type), *(StructField(n, LongType()) for n in ("start_word", "end_word", "edits"))])
    ids = [r.item_id for r in items]
    finder = ItemFinder([r.text for r in items], max_edited)

    @F.pandas_udf(ArrayType(place))
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out, texts = [], [(t or "").encode("utf-8", "surrogatepass").lower() for t in batch]
            while len(out) < len(texts):
                chunk, size = [], 0
                while len(out) + len(chunk) < len(texts) and (size < 1_000_000 or not chunk):
                    chunk.append(texts[len(out) + len(chunk)])
                    size += len(chunk[-1])
                begins, _, words = word_hashes(b"\n".join(chunk), NON_WORD)
                offsets = np.cumsum([0] + [len(t) + 1 for t in chunk])
                found = finder.find(words, np.searchsorted(begins, offsets))
                out += [[(ids[i], a, b, e) for i, a, b, e in found.get(k, ())] for k in range(len(chunk))]
            yield pd.Series(out)

    return search(text)


def find_leaks(docs: DataFrame, items: DataFrame, *, max_edited: float = 0.2, block: int = 20_000) -> DataFrame:
    """Where documents (``doc_id``, ``text``) hold benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``start_word``, ``end_word`` (exclusive) and
    ``edits``, at most ``max_edited`` of the item's words.  Case and punctuation don't
    count.  Items of fewer than ``FEWEST_WORDS`` words match only texts that hold nothing else.  Empty and NULL texts, of documents or items, match nothing; repeated rows and
    rows without an id are searched like any others; other columns are ignored.
    """
    parts = [
        docs.select("doc_id", F.inline(found_items(F.col("text"), part, items.schema["item_id"].dataType, max_edited=max_edited)))
        for part in _item_blocks(items, block)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def drop_leaking(docs: DataFrame, items: DataFrame, *, max_edited: float = 0.2, block: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that hold none of the items, by the rules of ``find_leaks``, columns unchanged.

    Rows with an empty or NULL text stay.
    """
    for part in _item_blocks(items, block):
        docs = docs.where(F.size(found_items(docs["text"], part, items.schema["item_id"].dataType, max_edited=max_edited)) == 0)
    return docs
