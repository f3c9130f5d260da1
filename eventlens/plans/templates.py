"""Template catalog jobs: compare, push and pull between the repository catalog
(``local_templates``) and the service catalog (``remote_templates``), plus lint, header
checks, name collisions and sandbox comparisons.

Both catalogs are tables keyed by (sandbox, name); every job is a set or join operation
on those keys, compared exactly (case and trailing spaces matter, NULL matches NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import REQUIRED_HEADER_FIELDS, header_field_present, normalise_sql, strip_outer_space
from eventlens.operators.keys import latest_per_key, null_safe_on, reconcile_keys, status_rank, upsert_by_key
from eventlens.plans.audit import findings

CATALOG_KEY = ["sandbox", "name"]


def template_diff(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Each (sandbox, name) with status MATCH, NEW (repository only) or MISSING (service only)."""
    diff = reconcile_keys(local, remote, CATALOG_KEY)
    return diff.orderBy(status_rank(F.col("status")), "sandbox", "name")


TEMPLATE_DIFF_SQL = """
WITH l AS (SELECT DISTINCT sandbox, "name" FROM local_templates),
r AS (SELECT DISTINCT sandbox, "name" FROM remote_templates)
SELECT COALESCE(l.sandbox, r.sandbox) AS sandbox, COALESCE(l."name", r."name") AS "name",
       CASE WHEN l.sandbox IS NOT DISTINCT FROM r.sandbox AND l."name" IS NOT DISTINCT FROM r."name"
                 AND (l."name" IS NOT NULL OR r."name" IS NOT NULL OR l.sandbox IS NOT NULL) AND l.sandbox IS NOT NULL AND r.sandbox IS NOT NULL
            THEN 'MATCH' WHEN r.sandbox IS NULL THEN 'NEW' ELSE 'MISSING' END AS status
FROM l FULL OUTER JOIN r ON l.sandbox IS NOT DISTINCT FROM r.sandbox AND l."name" IS NOT DISTINCT FROM r."name"
ORDER BY CASE status WHEN 'MATCH' THEN 0 WHEN 'NEW' THEN 1 ELSE 2 END, sandbox, "name"
"""


def new_template_id(sandbox, name):
    """Deterministic id for a created template: the same key always gets the same id, so a
    repeated push creates nothing new, and the ``tpl-`` form never equals a service uuid."""
    return F.concat(F.lit("tpl-"), F.substring(F.sha2(F.to_json(F.struct(sandbox.alias("s"), name.alias("n"))), 256), 1, 32))


def template_push(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Merge repository templates into the service catalog, labelling each row.

    Matching service rows take the winning file's text (greatest ``file_path``) and keep
    their id, owner and creation time; missing keys are created; nothing is deleted.
    """
    source = local.select("sandbox", "name", "sql", "file_path")
    now = F.current_timestamp()
    merged = upsert_by_key(
        remote,
        source.select("sandbox", "name", "sql", F.col("file_path").alias("_file")),
        CATALOG_KEY,
        keep=("template_id", "owner", "created_at", "updated_at"),
        order=F.col("_file"),
        created_defaults={
            "template_id": new_template_id(F.col("sandbox"), F.col("name")),
            "created_at": now,
            "updated_at": now,
        },
        updated_overrides={"updated_at": now},
    )
    return merged.select("template_id", "sandbox", "name", "sql", "owner", "created_at", "updated_at", "action")


def push_registry(local: DataFrame, pushed: DataFrame) -> DataFrame:
    """Registry rows of a push: sandbox, name, template_id, file_path and action per pushed key."""
    winners = latest_per_key(local, CATALOG_KEY, F.col("file_path"), ["file_path"])
    changed = pushed.where(F.col("action").isNotNull())
    on = null_safe_on(winners, changed, CATALOG_KEY)
    return winners.join(changed, on).select(
        winners.sandbox, winners.name, changed.template_id, winners.file_path, changed.action
    )


def shared_path(sandbox, name):
    """Repository path a pulled template is written to."""
    return F.concat(sandbox, F.lit("/templates/shared/"), name, F.lit(".sql"))


def template_pull(remote: DataFrame, local: DataFrame) -> DataFrame:
    """Pull service templates into each sandbox's shared folder of the repository catalog.

    Each service row maps to ``<sandbox>/templates/shared/<name>.sql``; among rows mapping
    to one path the latest ``updated_at`` (NULL lowest), then greatest id, wins.  Local
    files at those paths are overwritten (``updated``), new paths are ``created``, other
    files are unchanged.
    """
    pulled = remote.select(
        shared_path(F.col("sandbox"), F.col("name")).alias("file_path"),
        "sandbox",
        "name",
        F.coalesce(F.col("sql"), F.lit("")).alias("sql"),
        "template_id",
        "updated_at",
    )
    order = F.struct(F.col("updated_at"), F.col("template_id"))
    merged = upsert_by_key(
        local,
        pulled,
        ["file_path"],
        order=order,
        keep=("sandbox", "name", "modified_at"),
        created_defaults={"modified_at": F.current_timestamp()},
        updated_overrides={"modified_at": F.current_timestamp()},
    )
    return merged.select("file_path", "sandbox", "name", "sql", "modified_at", "action")


def pull_registry(remote: DataFrame) -> DataFrame:
    """Registry entries after a pull: sandbox, name, template_id and file_path per pulled path."""
    pulled = remote.select(
        shared_path(F.col("sandbox"), F.col("name")).alias("file_path"), "sandbox", "name", "template_id", "updated_at"
    )
    return latest_per_key(
        pulled, ["file_path"], F.struct("updated_at", "template_id"), ["sandbox", "name", "template_id"]
    ).select("sandbox", "name", "template_id", "file_path")


def template_content_diff(local: DataFrame, remote: DataFrame) -> DataFrame:
    """(file, service template) pairs of one key whose normalised texts differ; a service
    template without a text always does."""
    l = local.select("sandbox", "name", "file_path", normalise_sql(F.col("sql")).alias("l_sql"))
    r = remote.select(
        F.col("sandbox").alias("r_sandbox"), F.col("name").alias("r_name"), "template_id",
        normalise_sql(F.col("sql")).alias("r_sql"),
    )
    on = l.sandbox.eqNullSafe(r.r_sandbox) & l.name.eqNullSafe(r.r_name)
    pairs = l.join(r, on)
    return pairs.where(F.col("r_sql").isNull() | ~F.col("l_sql").eqNullSafe(F.col("r_sql"))).select(
        "sandbox", "name", "file_path", "template_id",
        F.length("l_sql").alias("local_chars"), F.length("r_sql").alias("remote_chars"),
    )


def duplicate_template_names(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Names colliding within a sandbox after lower-casing and trimming, in either catalog."""
    def side(df: DataFrame, label: str) -> DataFrame:
        keyed = df.where(F.col("name").isNotNull()).select(
            F.lit(label).alias("side"), "sandbox", F.lower(strip_outer_space(F.col("name"))).alias("name_key"), "name"
        )
        per_name = keyed.groupBy("side", "sandbox", "name_key", "name").agg(F.count(F.lit(1)).alias("n"))
        return (
            per_name.groupBy("side", "sandbox", "name_key")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") > 1)
        )

    return side(local, "local").unionByName(side(remote, "remote"))


def template_lint(local: DataFrame) -> DataFrame:
    """Write/DDL statements and unpruned event scans in repository templates, per file and rule."""
    return findings(local, "file_path", "sql", ("sandbox", "name")).select(
        "file_path", "sandbox", "name", "rule", "severity"
    )


def template_header_check(local: DataFrame) -> DataFrame:
    """Required comment-header fields (name, description, category, owner) missing per file."""
    missing = F.array_compact(F.array(*[
        F.when(~header_field_present(F.col("sql"), f), F.lit(f)) for f in REQUIRED_HEADER_FIELDS
    ]))
    return local.select("file_path", "sandbox", "name", F.explode(missing).alias("missing_field"))


def sandbox_template_diff(remote: DataFrame, source_sandbox: str, target_sandbox: str) -> DataFrame:
    """Names of one sandbox's service catalog against another's, and whether some pair of
    same-named templates carries identical text."""
    src = remote.where((F.col("sandbox") == source_sandbox) & F.col("name").isNotNull()).select("name", "sql")
    tgt = remote.where((F.col("sandbox") == target_sandbox) & F.col("name").isNotNull()).select("name", "sql")
    status = reconcile_keys(src, tgt, ["name"])
    same = (
        src.where(F.col("sql").isNotNull()).distinct()
        .join(tgt.where(F.col("sql").isNotNull()).distinct(), ["name", "sql"])
        .select("name").distinct().withColumn("_same", F.lit(True))
    )
    return (
        status.join(same, "name", "left")
        .select("name", "status", ((F.col("status") == "MATCH") & F.coalesce("_same", F.lit(False))).alias("same_text"))
        .orderBy(status_rank(F.col("status")), "name")
    )


SANDBOX_TEMPLATE_DIFF_SQL = """
WITH s AS (SELECT DISTINCT "name" FROM remote_templates WHERE sandbox = (SELECT MIN(sandbox) FROM remote_templates WHERE sandbox LIKE '%-dev') AND "name" IS NOT NULL),
t AS (SELECT DISTINCT "name" FROM remote_templates WHERE sandbox = (SELECT MIN(sandbox) FROM remote_templates WHERE sandbox LIKE '%-prod') AND "name" IS NOT NULL),
same AS (
  SELECT DISTINCT a."name" FROM remote_templates a JOIN remote_templates b ON a."name" = b."name" AND a.sql = b.sql
  WHERE a.sandbox = (SELECT MIN(sandbox) FROM remote_templates WHERE sandbox LIKE '%-dev') AND b.sandbox = (SELECT MIN(sandbox) FROM remote_templates WHERE sandbox LIKE '%-prod')
)
SELECT COALESCE(s."name", t."name") AS "name",
       CASE WHEN s."name" IS NOT NULL AND t."name" IS NOT NULL THEN 'MATCH' WHEN t."name" IS NULL THEN 'NEW' ELSE 'MISSING' END AS status,
       (s."name" IS NOT NULL AND t."name" IS NOT NULL AND COALESCE(s."name" IN (SELECT "name" FROM same), FALSE)) AS same_text
FROM s FULL OUTER JOIN t ON s."name" = t."name"
ORDER BY CASE status WHEN 'MATCH' THEN 0 WHEN 'NEW' THEN 1 ELSE 2 END, "name"
"""


_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _normalised(c: str) -> str:
    no_bom = "regexp_replace(" + c + ", '^\\x{FEFF}', '')"
    return "regexp_replace(replace(" + no_bom + ", chr(13) || chr(10), chr(10)), '" + _SPACE + "+$', '')"


TEMPLATE_CONTENT_DIFF_SQL = f"""
WITH l AS (SELECT sandbox, "name", file_path, {_normalised('sql')} AS t FROM local_templates),
r AS (SELECT sandbox, "name", template_id, {_normalised('sql')} AS t FROM remote_templates)
SELECT l.sandbox, l."name", l.file_path, r.template_id, CAST(length(l.t) AS INTEGER) AS local_chars,
       CAST(length(r.t) AS INTEGER) AS remote_chars
FROM l JOIN r ON l.sandbox IS NOT DISTINCT FROM r.sandbox AND l."name" IS NOT DISTINCT FROM r."name"
WHERE r.t IS NULL OR l.t IS DISTINCT FROM r.t
"""

DUPLICATE_TEMPLATE_NAMES_SQL = f"""
WITH a AS (
  SELECT 'local' AS side, sandbox, "name" FROM local_templates
  UNION ALL SELECT 'remote', sandbox, "name" FROM remote_templates
), k AS (
  SELECT side, sandbox, lower(regexp_replace("name", '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS name_key, "name"
  FROM a WHERE "name" IS NOT NULL
)
SELECT side, sandbox, name_key, COUNT(*) AS copies, COUNT(DISTINCT "name") AS variants
FROM k GROUP BY ALL HAVING COUNT(*) > 1
"""

TEMPLATE_HEADER_CHECK_SQL = f"""
WITH f AS (SELECT file_path, sandbox, "name", regexp_replace(sql, '^\\x{{FEFF}}', '') AS s FROM local_templates),
req AS (SELECT UNNEST(['name', 'description', 'category', 'owner']) AS missing_field)
SELECT file_path, sandbox, "name", missing_field FROM f, req
WHERE NOT COALESCE(regexp_matches(s, '(?m)^--[\\t\\x0B\\f\\r\\x1C-\\x1F \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]*' || missing_field || ':'), FALSE)
"""


def sandbox_promotion_diff(remote: DataFrame) -> DataFrame:
    """How far each template's text differs between an organisation's development, stage and production copies.

    Of several copies in one environment the last updated counts.  Comments and blank lines
    ahead of the query are left out; a difference is the number of lines that only one text has.
    """
    stages = ("dev", "stage", "prod")
    text = F.regexp_replace(F.regexp_replace(F.coalesce("sql", F.lit("")), r"^\uFEFF", ""), "\r\n", "\n")
    body = F.regexp_replace(F.regexp_replace(text, r"[ \t\r\n]++\z", ""), r"\A(?:(?:--[^\n]*+|[ \t]*+)(?:\n|\z))++", "")
    stage = F.regexp_extract("sandbox", r"(?s)-(dev|stage|prod)\z", 1)
    copies = (
        remote.withColumn("stage", stage).where("stage <> ''")
        .select(F.expr("left(sandbox, length(sandbox) - length(stage) - 1)").alias("org"), "name", "stage", F.struct("updated_at", "template_id", body.alias("body")).alias("copy"))
        .groupBy("org", "name").agg(*(F.max(F.when(F.col("stage") == s, F.col("copy"))).alias(s) for s in stages))
    )
    lines = [
        copies.where(f"{s}.body <> ''").select("org", "name", F.explode(F.split(f"{s}.body", "\n")).alias("line"), *(F.lit(int(s == t)).alias(t) for t in stages))
        for s in stages
    ]
    counts = lines[0].unionByName(lines[1]).unionByName(lines[2]).groupBy("org", "name", "line").agg(*(F.sum(s).alias(s) for s in stages))
    pairs = [("dev", "stage"), ("stage", "prod"), ("dev", "prod")]
    apart = counts.groupBy(F.col("org").alias("of_org"), F.col("name").alias("of_name")).agg(*(F.sum(F.abs(F.col(a) - F.col(b))).alias(f"{a}_{b}") for a, b in pairs))
    same = (F.col("org") == F.col("of_org")) & F.col("name").eqNullSafe(F.col("of_name"))
    return copies.join(apart, same, "left").select(
        "org", "name", *(F.col(f"{s}.template_id").alias(f"{s}_id") for s in stages),
        *(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.coalesce(f"{a}_{b}", F.lit(0))).cast("long").alias(f"{a}_{b}_lines") for a, b in pairs),
        F.coalesce(F.expr("dev.body = stage.body and stage.body = prod.body"), F.lit(False)).alias("in_sync"),
    )
