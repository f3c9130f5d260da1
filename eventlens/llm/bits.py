"""Sets of 64-bit hashes as bit arrays of a fixed size, for tasks to skip what cannot match.

A hash that was put in is always found; one that was not may be found too, the more often
the fuller the array is.  The size does not depend on the data, so the array can be sent to
every task however large the set is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAGE = 1 << 15


def slot(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The places of 64-bit hashes in an array of 2 ** ``bits`` bits."""
    return (hashes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def bit_array(slots: DataFrame, bits: int) -> np.ndarray:
    """An array of 2 ** ``bits`` bits in which those in column ``slot`` are set."""
    pages = slots.groupBy(F.shiftright("slot", 15).alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % _PAGE).alias("set"))
    array = np.zeros(max(1, (1 << bits) // _PAGE) * _PAGE // 8, np.uint8)
    for page, part in pages.toLocalIterator():
        array[page * _PAGE // 8 : (page + 1) * _PAGE // 8] = np.frombuffer(part, np.uint8)
    return array


def is_set(array: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """True for the slots whose bit is set."""
    return (array[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
