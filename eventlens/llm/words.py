"""Words of a text and rolling hashes over them, as numpy arrays.

A hash of any stretch is the difference of two running sums, so hashing every word, and
every window of n words, takes time in proportion to the text whatever n is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: True for the bytes between words: ASCII white space.
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: True for every ASCII byte that is neither a letter nor a digit.
NON_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base to the powers 0..n modulo 2**64, and their inverses."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(2 * n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of every stretch of ``values`` from a start to its end (exclusive)."""
    up, down = _power_tables(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def word_hashes(data: bytes, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte and the 64-bit hash of every word; ``between`` marks separator bytes."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~between[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, stretch_hashes(raw + np.uint64(1), starts, ends)


def window_hashes(words: np.ndarray, n: int, at: np.ndarray | None = None) -> np.ndarray:
    """The hash of every window of ``n`` consecutive words, or of those that start ``at`` some places."""
    if at is None:
        at = np.arange(max(0, len(words) - n + 1))
    return stretch_hashes(words, at, at + n)


def texts_in_chunks(
    texts: list[str | None], size: int = 1_000_000, *, between: np.ndarray = SPACES, lower: bool = False
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The word hashes of many short texts at once, in chunks of about ``size`` bytes.

    Yields which texts a chunk holds, all their words in a row, and the place of each
    text's first word, with the number of words at the end.  ``between`` marks separator
    bytes, a line feed among them; ``lower`` makes A-Z small letters.
    """
    first, chunk, length = 0, [], 0
    for i, text in enumerate(texts, 1):
        chunk.append((text or "").encode("utf-8", "surrogatepass"))
        length += len(chunk[-1])
        if length >= size or i == len(texts):
            data = b"\n".join(chunk)
            begins, _, words = word_hashes(data.lower() if lower else data, between)
            offsets = np.cumsum([0] + [len(t) + 1 for t in chunk])
            yield slice(first, i), words, np.searchsorted(begins, offsets)
            first, chunk, length = i, [], 0


def repeated(values: np.ndarray) -> np.ndarray:
    """True where a value occurs more than once."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(values, twice) if len(twice) else np.zeros(len(values), bool)


def covered(windows: np.ndarray, n: int, total: int) -> np.ndarray:
    """True for the words inside any marked window of ``n`` words."""
    steps = np.zeros(total + 1, np.int64)
    first = np.flatnonzero(windows)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + n, -1)
    return np.cumsum(steps[:-1]) > 0
