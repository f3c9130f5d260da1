"""Pack tokenised documents into training sequences of a fixed length.

Every task packs what it tokenises, so no text or token crosses the network.  It keeps a
fixed number of sequences open and puts each piece where it leaves the least room.  The
open sequences are found through a bitset with one bit per amount of free room: the
lowest bit at or above the piece's length is the best fit.  When nothing fits and no
further sequence may be opened, the fullest one is closed first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

_ENCODERS: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers.

    The vocabulary is a byte-level BPE that lower-cases, drops white space and parts
    letters from other characters.  A text's ids are then those of its words one after
    another, so each distinct word is tokenised once and looked up from then on.
    """

    MAX_WORDS = 1_500_000
    #: Punctuation at a word's end is a token run of its own when a letter precedes it.
    MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.coded = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self._forget()
        # Byte-level vocabularies write printable bytes as themselves and others from 256 up.
        unseen = [b for b in range(256) if b <= 0x20 or 0x7F <= b <= 0xA0 or b == 0xAD]
        self.printed = {b: 256 + i for i, b in enumerate(unseen)}

    @classmethod
    def shared(cls, vocabulary: str) -> WordEncoder:
        """One encoder per Python worker, which keeps its words between tasks."""
        if vocabulary not in _ENCODERS:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _ENCODERS[vocabulary] = cls(vocabulary)
        return _ENCODERS[vocabulary]

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {}
        self.endings: dict[str, bytes] = {}

    def _slowly(self, words: list[str]) -> list[bytes]:
        """The ids of each word by all of the tokenizer's steps."""
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [b"".join([self.coded[i] for i in x.ids]) for x in found]

    def _learn(self, words: set[str]) -> None:
        known, stems, endings, coded = self.known, self.stems, self.endings, self.coded
        tokenize, rest = self.tokenizer.model.tokenize, []
        for word in words:
            stem = word.rstrip(self.MARKS).lower()
            ids = stems.get(stem)
            if ids is None:
                if not (stem.isalpha() and max(stem) < "\u0250"):
                    rest.append(word)  # digits, other scripts and inner punctuation
                    continue
                printed = stem if stem.isascii() else stem.encode().decode("latin-1").translate(self.printed)
                ids = stems[stem] = b"".join([coded[t.id] for t in tokenize(printed)])
            if len(stem) < len(word):
                marks = word[len(stem) :]
                if marks not in endings:
                    endings[marks] = self._slowly([marks])[0]
                ids += endings[marks]
            known[word] = ids
        known.update(zip(rest, self._slowly(rest)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) + len(self.stems) > self.MAX_WORDS:
            self._forget()
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self._learn(set().union(*split) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


class OpenSequences:
    """Best fit over a bounded number of open sequences."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free = 0  # bit f is set while an open sequence has room for f tokens
        self.by_room: dict[int, list[int]] = {}
        self.open = self.started = 0

    def _take(self, room: int) -> int:
        sequences = self.by_room[room]
        sequence = sequences.pop()
        if not sequences:
            self.free ^= 1 << room
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``length`` tokens."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.open >= self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, room = self.started, self.capacity
            self.started += 1
        if left := room - length:
            self.by_room.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - room


def _in_chunks(texts: list[str], size: int) -> Iterator[slice]:
    """Slices of about ``size`` characters."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield slice(first, i + 1)
            first, total = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    end_token: int = 0,
    open_sequences: int = 4096,
    chunk_chars: int = 4_000_000,
) -> DataFrame:
    """Cut and pack ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    A document is its tokens and ``end_token``.  Only longer ones are cut, into full
    pieces and a rest.  Returns one row per piece: ``doc_id``, ``piece``, ``start`` (its
    place in the document), ``length``, ``token_ids`` (little-endian 32-bit integers),
    ``sequence_id`` and ``offset``.

    A NULL or empty text is just the end token.  Repeated rows are packed like any
    others; columns besides the two are ignored; an empty table gives no rows.  The
    vocabulary must drop white space and lie where Spark's driver can read it.  Pieces
    wait in groups of about ``chunk_chars`` characters, so that long ones are placed first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_token.to_bytes(4, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder.shared(vocabulary.value)
        sequences = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for chunk in _in_chunks(texts, chunk_chars):
                pieces = []
                for doc, ids in zip(batch["doc_id"].iloc[chunk], encoder.encode(texts[chunk])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        pieces.append((doc, piece, at // 4, ids[at : at + 4 * capacity]))
                pieces.sort(key=lambda p: -len(p[3]))
                rows = []
                for doc, piece, start, ids in pieces:
                    sequence, offset = sequences.place(len(ids) // 4)
                    rows.append((doc, piece, start, len(ids) // 4, ids, first + sequence, offset))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "token_ids", "sequence_id", "offset"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        pack, f"doc_id {doc_type}, piece int, start long, length long, token_ids binary, sequence_id long, offset long"
    )
