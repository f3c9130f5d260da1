"""Rule-based classifiers: acquisition channel, churn tier and query-text audit rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Acquisition channel labels, in the order the rules are tried.
PAID_SEARCH, EMAIL, PAID_SOCIAL, ORGANIC_SEARCH, DIRECT, OTHER = (
    "Paid Search", "Email", "Paid Social", "Organic Search", "Direct", "Other",
)


def acquisition_channel(medium: Column, referrer: Column) -> Column:
    """First rule that holds: UTM medium cpc / email / social (exact), a referrer that
    contains ``google`` (case-sensitive), no referrer; anything else (an empty referrer
    too) is Other."""
    return (
        F.when(medium == "cpc", PAID_SEARCH)
        .when(medium == "email", EMAIL)
        .when(medium == "social", PAID_SOCIAL)
        .when(referrer.contains("google"), ORGANIC_SEARCH)
        .when(referrer.isNull(), DIRECT)
        .otherwise(OTHER)
    )


def churn_tier(days_inactive: Column, inactive_days: int = 60) -> Column:
    """``at_risk`` from the inactivity threshold to 90 days, ``churned`` 91-180, else
    ``deeply_churned``."""
    return (
        F.when(days_inactive.between(inactive_days, 90), "at_risk")
        .when(days_inactive.between(91, 180), "churned")
        .otherwise("deeply_churned")
    )


# White space as Python's str.isspace() knows it (ASCII and Unicode spaces), as a regex class body.
WHITESPACE_CLASS = r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"

# Statement keywords that make a query write or change a table; each is an error finding.
WRITE_WORDS = ("DROP", "TRUNCATE", "DELETE", "INSERT", "CREATE", "ALTER")
PARTITION_RULE = "missing_partition_filter"
RULE_SEVERITY = {**{w: "error" for w in WRITE_WORDS}, PARTITION_RULE: "warning"}

_WORD_CHAR = r"\p{L}\p{N}_"


def word_pattern(word: str) -> str:
    """Case-insensitive whole-word match: neither neighbour is a letter, digit or underscore."""
    return rf"(?iu)(?<![{_WORD_CHAR}]){word}(?![{_WORD_CHAR}])"


EVENT_SCAN_PATTERN = rf"(?iu)FROM[{WHITESPACE_CLASS}]+experience_events"
PARTITION_COLUMN_PATTERN = r"(?iu)_acp_year"


def scans_events(text: Column) -> Column:
    """Text reads the event table (``FROM`` + white space + ``experience_events``, any continuation)."""
    return text.rlike(EVENT_SCAN_PATTERN)


def mentions_partition(text: Column) -> Column:
    return text.rlike(PARTITION_COLUMN_PATTERN)


def unpruned_scan(text: Column) -> Column:
    """Event-table scan with no year-partition column anywhere in the text; NULL text is never one."""
    return F.coalesce(scans_events(text) & ~mentions_partition(text), F.lit(False))


WRITE_WORDS_PATTERN = word_pattern("(" + "|".join(WRITE_WORDS) + ")")


def audit_findings(text: Column) -> Column:
    """Array of rule names that fire on ``text`` (empty for NULL or blank text).

    The six keyword rules share one pass over the text: every whole-word occurrence is
    extracted and upper-cased (``ınsert`` becomes ``INSERT``, as case-insensitive
    matching has it), and only the rules' own names are kept, each once.
    """
    found = F.transform(F.regexp_extract_all(text, F.lit(WRITE_WORDS_PATTERN), F.lit(1)), lambda w: F.upper(F.replace(w, F.lit("İ"), F.lit("I"))))
    words = F.array_intersect(found, F.array(*map(F.lit, WRITE_WORDS)))
    partition = F.array_compact(F.array(F.when(unpruned_scan(text), F.lit(PARTITION_RULE))))
    return F.coalesce(F.concat(words, partition), F.array().cast("array<string>"))


def severity(rule: Column) -> Column:
    return F.when(rule == PARTITION_RULE, F.lit("warning")).otherwise(F.lit("error"))
