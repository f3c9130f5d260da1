"""Query text without what hides its structure: comments, literals and layout.

A text is first cut into pieces in one pass, in the order they occur.  So ``'--'`` is a
literal and not the start of a comment, and a quote inside a comment opens nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME = r"\p{L}\p{N}_"
# Unclosed comments and quotes run to the end of the text.
_PIECES = "|".join([
    r"--[^\n]*+",
    r"/\*(?:[^*]++|\*(?!/))*+(?:\*/)?+",
    r"'(?:[^'\\]++|\\[\s\S]?+)*+'?+",
    r'"(?:[^"\\]++|\\[\s\S]?+)*+"?+',
    r"[^'\"/-]++",
    r"[\s\S]",
])


def _rewritten(text: Column, change: Callable[[Column], Column]) -> Column:
    """``text`` with every comment a space and ``change`` applied to its other pieces."""
    pieces = F.regexp_extract_all(text, F.lit(f"({_PIECES})"), F.lit(1))
    comment = lambda p: p.startswith("--") | p.startswith("/*")
    return F.array_join(F.transform(pieces, lambda p: F.when(comment(p), " ").otherwise(change(p))), "")


def whole_word(words: str) -> str:
    """Pattern for any of the words (``a|b``) that is not part of a longer name."""
    return rf"(?<![{_NAME}])(?:{words})(?![{_NAME}])"


def query_shape(text: Column) -> Column:
    """What stays the same when a query is run again with other values.

    Literals in single or double quotes and numbers become ``?``; comments, letter case
    (A-Z), white space and semicolons at the ends make no difference.
    """
    no_literals = _rewritten(text, lambda p: F.when(p.startswith("'") | p.startswith('"'), "?").otherwise(p))
    plain = F.regexp_replace(no_literals, rf"(?<![{_NAME}.])[0-9][{_NAME}.]*+", "?")
    lower = F.translate(plain, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.regexp_replace(lower, r"[ \t\r\n]++", " "), r"\A[ ;]++|[ ;]++\z", "")


def statements(text: Column) -> Column:
    """The statements of a script, without comments and with empty single-quoted literals.

    Double quotes may hold names, so their text stays.
    """
    return F.split(_rewritten(text, lambda p: F.when(p.startswith("'"), "''").otherwise(p)), ";")
