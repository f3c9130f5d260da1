"""Query-history reports: rule findings, daily audit counts, unpruned event scans, scan
cost by partition filter, template usage and table references.

Rules are regular expressions evaluated by Spark on the raw text; findings are small
rows (query id, rule), produced before any de-duplication so that the shuffles never
carry the query text itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import clock, rules
from eventlens.functions.clock import utc_date
from eventlens.functions.querytext import query_shape, statements, whole_word


def findings(df: DataFrame, id_col: str, text_col: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (row, rule that fires): ``id_col``, ``rule``, ``severity`` and ``carry`` columns."""
    exploded = df.select(id_col, *carry, F.explode(rules.audit_findings(F.col(text_col))).alias("rule"))
    return exploded.withColumn("severity", rules.severity(F.col("rule")))


def query_log_audit(query_log: DataFrame) -> DataFrame:
    """Distinct (query_id, rule, severity) findings of the query history."""
    return findings(query_log, "query_id", "sql_text").select("query_id", "rule", "severity").distinct()


_WORD_SQL = "CASE WHEN regexp_matches(s, '(^|[^\\pL\\pN_]){w}($|[^\\pL\\pN_])', 'i') THEN '{W}' END"
_SPACE_SQL = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_RULES_SQL = f"""
WITH t AS (SELECT query_id, sql_text AS s, sandbox, submitted_by, submitted_at FROM query_log),
f AS (
  SELECT *, UNNEST(list_filter([
    {", ".join(_WORD_SQL.format(w=w.lower(), W=w) for w in rules.WRITE_WORDS)},
    CASE WHEN regexp_matches(s, 'from{_SPACE_SQL}+experience_events', 'i') AND NOT regexp_matches(s, '_acp_year', 'i')
         THEN 'missing_partition_filter' END], lambda x: x IS NOT NULL)) AS rule
  FROM t WHERE s IS NOT NULL
)
"""

TEMPLATE_LINT_SQL = _RULES_SQL.replace(
    "SELECT query_id, sql_text AS s, sandbox, submitted_by, submitted_at FROM query_log",
    'SELECT file_path, sql AS s, sandbox, "name" FROM local_templates',
) + """
SELECT DISTINCT file_path, sandbox, "name", rule,
       CASE WHEN rule = 'missing_partition_filter' THEN 'warning' ELSE 'error' END AS severity
FROM f
"""

QUERY_LOG_AUDIT_SQL = _RULES_SQL + """
SELECT DISTINCT query_id, rule, CASE WHEN rule = 'missing_partition_filter' THEN 'warning' ELSE 'error' END AS severity
FROM f
"""


def query_audit_summary(query_log: DataFrame) -> DataFrame:
    """Per (UTC day, sandbox, rule): severity, distinct queries and distinct submitters."""
    f = findings(
        query_log.withColumn("audit_date", utc_date(F.col("submitted_at"))),
        "query_id", "sql_text", ("audit_date", "sandbox", "submitted_by"),
    ).distinct()
    # Copies of a query are identical, so the distinct findings hold one row per
    # (query, rule): queries are counted per submitter, then submitters per group.
    keys = ["audit_date", "sandbox", "rule", "severity"]
    per_submitter = f.groupBy(*keys, "submitted_by").agg(F.count(F.lit(1)).alias("n"))
    return per_submitter.groupBy(*keys).agg(
        F.sum("n").alias("queries"), F.count("submitted_by").alias("submitters")
    ).select("audit_date", "sandbox", "rule", "severity", "queries", "submitters")


QUERY_AUDIT_SUMMARY_SQL = _RULES_SQL + """
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS audit_date, sandbox, rule,
       CASE WHEN rule = 'missing_partition_filter' THEN 'warning' ELSE 'error' END AS severity,
       COUNT(DISTINCT query_id) AS queries, COUNT(DISTINCT submitted_by) AS submitters
FROM f GROUP BY ALL
"""


def _distinct_queries(query_log: DataFrame, *cols) -> DataFrame:
    """One row per query id (log copies are identical), with the text reduced to flags."""
    return query_log.select("query_id", *cols).distinct()


def unpruned_scan_report(query_log: DataFrame) -> DataFrame:
    """Per (sandbox, submitter) with unpruned event scans: all queries, unpruned ones, the
    latest unpruned run and failed unpruned runs."""
    q = _distinct_queries(
        query_log, "sandbox", "submitted_by", "submitted_at", "state",
        rules.unpruned_scan(F.col("sql_text")).alias("unpruned"),
    )
    unpruned = F.col("unpruned")
    return (
        q.groupBy("sandbox", "submitted_by")
        .agg(
            F.count(F.lit(1)).alias("queries"),
            F.count(F.when(unpruned, F.lit(1))).alias("unpruned"),
            F.max(F.when(unpruned, F.col("submitted_at"))).alias("last_unpruned_at"),
            F.count(F.when(unpruned & (F.col("state") == "FAILED"), F.lit(1))).alias("failed_unpruned"),
        )
        .where(F.col("unpruned") > 0)
    )


UNPRUNED_SCAN_REPORT_SQL = f"""
WITH q AS (
  SELECT DISTINCT query_id, sandbox, submitted_by, submitted_at, state,
    COALESCE(regexp_matches(sql_text, 'from{_SPACE_SQL}+experience_events', 'i') AND NOT regexp_matches(sql_text, '_acp_year', 'i'), FALSE) AS u
  FROM query_log
)
SELECT sandbox, submitted_by, COUNT(*) AS queries, COUNT(*) FILTER (WHERE u) AS unpruned,
       MAX(submitted_at) FILTER (WHERE u) AS last_unpruned_at,
       COUNT(*) FILTER (WHERE u AND state = 'FAILED') AS failed_unpruned
FROM q GROUP BY ALL HAVING COUNT(*) FILTER (WHERE u) > 0
"""


def scan_cost_by_partition_filter(query_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Run-time percentiles of successful event-table scans, per sandbox and whether the
    text filters on the year partition."""
    q = _distinct_queries(
        query_log.where((F.col("state") == "SUCCESS") & F.col("duration_ms").isNotNull()),
        "sandbox", "duration_ms",
        F.coalesce(rules.scans_events(F.col("sql_text")), F.lit(False)).alias("scan"),
        F.coalesce(rules.mentions_partition(F.col("sql_text")), F.lit(False)).alias("pruned"),
    ).where("scan")
    return q.groupBy("sandbox", "pruned").agg(
        F.count(F.lit(1)).alias("queries"),
        F.percentile_approx("duration_ms", 0.5, accuracy).alias("p50_ms"),
        F.percentile_approx("duration_ms", 0.95, accuracy).alias("p95_ms"),
        F.avg("duration_ms").alias("avg_ms"),
    )


def template_usage(remote_templates: DataFrame, query_log: DataFrame) -> DataFrame:
    """Runs, failed runs, last run and distinct submitters per service template, unused ones included."""
    runs = _distinct_queries(
        query_log.where(F.col("template_id").isNotNull()), "template_id", "state", "submitted_at", "submitted_by"
    )
    per_submitter = runs.groupBy("template_id", "submitted_by").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("state") == "FAILED", F.lit(1))).alias("failed_runs"),
        F.max("submitted_at").alias("last_run_at"),
    )
    per_template = per_submitter.groupBy("template_id").agg(
        F.sum("runs").alias("runs"),
        F.sum("failed_runs").alias("failed_runs"),
        F.max("last_run_at").alias("last_run_at"),
        F.count("submitted_by").alias("submitters"),
    )
    return remote_templates.select("template_id", "sandbox", "name").join(per_template, "template_id", "left").select(
        "template_id", "sandbox", "name",
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce("failed_runs", F.lit(0)).cast("bigint").alias("failed_runs"),
        "last_run_at",
        F.coalesce("submitters", F.lit(0)).cast("bigint").alias("submitters"),
    )


TEMPLATE_USAGE_SQL = """
WITH q AS (SELECT DISTINCT query_id, template_id, state, submitted_at, submitted_by FROM query_log WHERE template_id IS NOT NULL),
u AS (
  SELECT template_id, COUNT(*) AS runs, COUNT(*) FILTER (WHERE state = 'FAILED') AS failed_runs,
         MAX(submitted_at) AS last_run_at, COUNT(DISTINCT submitted_by) AS submitters
  FROM q GROUP BY template_id
)
SELECT t.template_id, t.sandbox, t."name", COALESCE(u.runs, 0) AS runs, COALESCE(u.failed_runs, 0) AS failed_runs,
       u.last_run_at, COALESCE(u.submitters, 0) AS submitters
FROM remote_templates t LEFT JOIN u ON t.template_id = u.template_id
"""

# A table name, with or without quotes and schema, that is no function call.
_PART = r"(?:`[^`]++`|\"[^\"]++\"|[\p{L}_][\p{L}\p{N}_$]*+)"
_TABLE = rf"{_PART}(?:\.{_PART})*+(?!\s*\()"
# Tables in a row; a word after a table is its alias only if a comma follows.
_TABLES = rf"{_TABLE}(?:(?:\s+(?:AS\s+)?{_PART})?\s*,\s*{_TABLE})*+"
# FROM that names no table to read: inside a function call, in a comparison, or after DELETE.
_OTHER_FROM = r"(?i)\b(?:EXTRACT|TRIM|SUBSTRING|OVERLAY)\s*\([^()]*?\bFROM\b|\bDISTINCT\s+FROM\b|\bDELETE\s+FROM\b"
_READ = rf"(?i)\b(?:FROM|JOIN|USING)\s+(?!(?:SELECT|LATERAL|VALUES)\b)({_TABLES})"
_WRITE = (
    r"(?i)(?:(?:\A|\))\s*UPDATE|\b(?:INSERT\s+(?:INTO|OVERWRITE)(?:\s+TABLE)?+|MERGE\s+INTO|DELETE\s+FROM|TRUNCATE(?:\s+TABLE)?+"
    r"|(?:CREATE|DROP|ALTER)(?:\s+(?:OR\s+REPLACE|GLOBAL|TEMP|TEMPORARY|EXTERNAL|MATERIALIZED))*+\s+(?:TABLE|VIEW)))"
    rf"(?:\s+IF\s+(?:NOT\s+)?EXISTS)?+\s+({_TABLE}|{_PART}(?:\.{_PART})*+)"
)
_WITH_NAME = rf"(?i)(?:\bWITH(?:\s+RECURSIVE)?+|,)\s*({_PART})(?:\s*\([^()]*\))?\s+AS\s*(?:(?:NOT\s+)?MATERIALIZED\s*)?\("


def _names(text, pattern: str):
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda t: F.lower(F.regexp_replace(t, "[`\"]", "")))


def table_references(df: DataFrame, id_col: str, text_col: str, source: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Tables each text reads and writes: ``source, ref_id, table_name, access, partition_filtered``.

    Comments and literals are no references, nor are names that the statement defines by
    ``WITH``.  ``partition_filtered`` is set for reads of the event table: whether every
    statement that reads it names the year-partition column.  Tables listed after a
    subquery (``FROM (...) x, t``) are not found.
    """
    each = df.select(F.col(id_col).cast("string").alias("ref_id"), *carry, F.explode(statements(F.col(text_col))).alias("sql"))
    lists = F.regexp_extract_all(F.regexp_replace("sql", _OTHER_FROM, " "), F.lit(_READ), F.lit(1))
    read = F.flatten(F.transform(lists, lambda l: _names(l, rf"(?:\A|,)\s*({_TABLE})")))
    tagged = lambda names, access: F.transform(names, lambda t: F.struct(t.alias("table_name"), F.lit(access).alias("access")))
    # Everything per statement is computed in this projection, before rows fan out per reference.
    found = each.select(
        "ref_id", *carry, F.col("sql").rlike("(?i)_acp_year").alias("filtered"),
        F.array_union(
            tagged(F.array_except(read, _names(F.col("sql"), _WITH_NAME)), "read"), tagged(_names(F.col("sql"), _WRITE), "write")
        ).alias("refs"),
    )
    scan = (F.col("access") == "read") & (F.substring_index("table_name", ".", -1) == "experience_events")
    return (
        found.select("ref_id", *carry, "filtered", F.inline("refs"))
        .groupBy("ref_id", *carry, "table_name", "access").agg(F.min(F.when(scan, F.col("filtered"))).alias("partition_filtered"))
        .select(F.lit(source).alias("source"), "ref_id", *carry, "table_name", "access", "partition_filtered")
    )


def query_table_references(query_log: DataFrame, local_templates: DataFrame) -> DataFrame:
    """Read and write table references of every logged query and every repository template."""
    logged = table_references(query_log, "query_id", "sql_text", "query_log", ("sandbox",))
    files = table_references(local_templates, "file_path", "sql", "local_templates", ("sandbox",))
    return logged.unionByName(files)


def template_candidates(query_log: DataFrame, remote_templates: DataFrame) -> DataFrame:
    """Ad-hoc reading queries run more than once with only the values changed.

    One row per query shape, with its runs, submitters, total run time and last run, and
    how many service templates have the same shape already.
    """
    reads = F.col("shape").rlike(r"\A" + whole_word("select|with")) & ~F.col("shape").rlike(whole_word("|".join(rules.WRITE_WORDS).lower()))
    runs = _distinct_queries(
        query_log.where("template_id is null"), "submitted_by", "submitted_at", "duration_ms",
        query_shape(F.col("sql_text")).alias("shape"),
    ).where(reads)
    # Runs are summed per submitter first, which also spreads a shape that a scheduler repeats.
    per_submitter = runs.groupBy("shape", "submitted_by").agg(
        F.count(F.lit(1)).alias("queries"), F.sum("duration_ms").alias("total_ms"), F.max("submitted_at").alias("last_at")
    )
    repeated = per_submitter.groupBy("shape").agg(
        F.sum("queries").alias("queries"), F.count("submitted_by").alias("submitters"),
        F.coalesce(F.sum("total_ms"), F.lit(0)).alias("total_ms"), F.max("last_at").alias("last_at"),
    ).where("queries > 1")
    saved = remote_templates.groupBy(query_shape(F.col("sql")).alias("shape")).agg(F.count(F.lit(1)).alias("templates"))
    return repeated.join(saved, "shape", "left").withColumn("templates", F.coalesce("templates", F.lit(0)).cast("long"))


def run_time_summaries(query_log: DataFrame) -> DataFrame:
    """One row per sandbox and UTC day: the number of queries with a run time, and a sketch of these times.

    Sketches have a fixed size and can be merged, so any range of days has its percentiles
    without the log.
    """
    runs = _distinct_queries(query_log, "sandbox", "submitted_at", "duration_ms").where("duration_ms is not null")
    return runs.groupBy("sandbox", utc_date(F.col("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("queries"), F.kll_sketch_agg_bigint("duration_ms").alias("sketch")
    )


def run_time_percentiles(summaries: DataFrame, as_of=None, ranges: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Queries and approximate median and 95th percentile of their run time per sandbox, for the last days of each range."""
    today = F.lit(clock.instant(as_of).date())
    age = F.datediff(today, F.col("day"))
    days = F.explode(F.filter(F.array(*map(F.lit, ranges)), lambda n: n >= age)).alias("days")
    merged = summaries.where(age > 0).select("*", days).groupBy("sandbox", "days").agg(
        F.sum("queries").alias("queries"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )
    return merged.select(
        "sandbox", "days", "queries",
        *(F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in (("p50_ms", 0.5), ("p95_ms", 0.95))),
    )


def template_change_impact(query_log: DataFrame, remote_templates: DataFrame) -> DataFrame:
    """Runs, failures and median run time of each template before and after its last update.

    Only templates with runs on both sides are listed.  The median is that of successful runs.
    Equal run times are counted before the shuffle, so a template that a scheduler runs all day
    sends few rows.
    """
    catalog = remote_templates.where("updated_at is not null").select("template_id", F.col("sandbox").alias("of_sandbox"), "name", "updated_at")
    runs = _distinct_queries(query_log, "template_id", "submitted_at", "state", "duration_ms").join(catalog, "template_id")
    before = F.coalesce(F.col("submitted_at") < F.col("updated_at"), F.lit(False))
    sides = {"before": before, "after": ~before}
    failed, time = F.col("state") == "FAILED", F.when(F.col("state") == "SUCCESS", F.col("duration_ms"))
    return runs.groupBy("template_id", F.col("of_sandbox").alias("sandbox"), "name", "updated_at").agg(
        *(F.count_if(side).alias(f"runs_{name}") for name, side in sides.items()),
        *(F.count_if(side & failed).alias(f"failed_{name}") for name, side in sides.items()),
        *(F.percentile(F.when(side, time), 0.5).alias(f"median_ms_{name}") for name, side in sides.items()),
    ).where("runs_before > 0 and runs_after > 0")


TEMPLATE_CHANGE_IMPACT_SQL = """
WITH q AS (SELECT DISTINCT query_id, template_id, submitted_at, state, duration_ms FROM query_log),
r AS (
  SELECT t.template_id, t.sandbox, t."name", t.updated_at, state, duration_ms, COALESCE(submitted_at < updated_at, FALSE) AS early
  FROM q JOIN remote_templates t ON q.template_id = t.template_id WHERE updated_at IS NOT NULL
)
SELECT template_id, sandbox, "name", updated_at, COUNT(*) FILTER (WHERE early) AS runs_before, COUNT(*) FILTER (WHERE NOT early) AS runs_after,
       COUNT(*) FILTER (WHERE early AND state = 'FAILED') AS failed_before, COUNT(*) FILTER (WHERE NOT early AND state = 'FAILED') AS failed_after,
       median(duration_ms) FILTER (WHERE early AND state = 'SUCCESS') AS median_ms_before,
       median(duration_ms) FILTER (WHERE NOT early AND state = 'SUCCESS') AS median_ms_after
FROM r GROUP BY ALL HAVING runs_before > 0 AND runs_after > 0
"""
