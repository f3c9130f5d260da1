"""Template text helpers: normalisation for comparison and comment-header fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.rules import WHITESPACE_CLASS

# Fields every template's comment header must carry.
REQUIRED_HEADER_FIELDS = ("name", "description", "category", "owner")

_INLINE_SPACE = WHITESPACE_CLASS.replace(r"\n", "")


def normalise_sql(text: Column) -> Column:
    """Drop one leading byte-order mark, turn CRLF into LF and strip white space at the end."""
    no_bom = F.regexp_replace(text, r"^\uFEFF", "")
    lf = F.regexp_replace(no_bom, "\r\n", "\n")
    return F.regexp_replace(lf, rf"[{WHITESPACE_CLASS}]+\z", "")


def strip_outer_space(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware, unlike ``trim``)."""
    return F.regexp_replace(text, rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z", "")


def header_field_present(text: Column, field: str) -> Column:
    """Some LF-separated line starts with ``--``, optional white space, then ``field:``."""
    no_bom = F.regexp_replace(text, r"^\uFEFF", "")
    return F.coalesce(no_bom.rlike(rf"(?dm)^--[{_INLINE_SPACE}]*{field}:"), F.lit(False))
