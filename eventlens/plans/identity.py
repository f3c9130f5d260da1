"""Identity reports: the visitor-to-customer link table, activity per link and per
customer, shared-device conflicts, and persons stitched across all identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import clock
from eventlens.functions.clock import utc_date
from eventlens.functions.identity import EMAIL, STITCHED_NAMESPACES, VISITOR, crmid, ecid, email_hash, first_identity
from eventlens.operators.components import connected_components
from eventlens.operators.relational import join_identity, sort_desc
from eventlens.plans.common import registrations
from eventlens.sources.storage import ensure_checkpoint_dir


def identity_links(profiles: DataFrame, *, with_primary: bool = True) -> DataFrame:
    """Distinct (ecid, crmid, email_hash[, is_primary_ecid]) of the profile snapshot.

    Only element 0 of each namespace is read; rows without a visitor or a customer id
    are dropped.  The identities are extracted before ``distinct`` because Spark cannot
    compare map columns.
    """
    cols = [ecid().alias("ecid"), crmid().alias("crmid"), email_hash().alias("email_hash")]
    if with_primary:
        cols.append(first_identity("ECID", "primary").alias("is_primary_ecid"))
    return (
        profiles.select(*cols)
        .where(F.col("ecid").isNotNull() & F.col("crmid").isNotNull())
        .distinct()
    )


IDENTITY_LINKS_SQL = """
SELECT DISTINCT identityMap['ECID'][1].id AS ecid, identityMap['CRMID'][1].id AS crmid,
       identityMap['Email'][1].id AS email_hash, identityMap['ECID'][1]."primary" AS is_primary_ecid
FROM profile_snapshot_export
WHERE identityMap['ECID'][1].id IS NOT NULL AND identityMap['CRMID'][1].id IS NOT NULL
"""


def _events_per_visitor(events: DataFrame, as_of, days: int) -> DataFrame:
    """Recent events counted per visitor before any join, so a hot visitor is one row.

    The window bounds time only: rows count whatever year partition they were filed in.
    """
    window = clock.trailing_window(events, as_of, days, year_partition=None)
    return (
        window.select(ecid().alias("ecid"), "timestamp")
        .where(F.col("ecid").isNotNull())
        .groupBy("ecid")
        .agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last_ts"), F.min("timestamp").alias("first_ts"))
    )


def identity_activity(
    profiles: DataFrame, events: DataFrame, as_of=None, days: int = 7, *, dedupe_links: bool = False
) -> DataFrame:
    """Recent event count per (customer, visitor, email) link, busiest first.

    Events are counted per visitor first, then joined to the links and summed: the same
    result as joining raw events, with a shuffle of one row per visitor.  By default a
    link seen with both primary flags counts twice (the link table keeps the flag);
    ``dedupe_links`` drops the flag so it counts once.
    """
    links = identity_links(profiles, with_primary=not dedupe_links)
    counts = _events_per_visitor(events, as_of, days)
    totals = join_identity(links, counts).groupBy("crmid", "ecid", "email_hash").agg(F.sum("n").alias("total_events"))
    return sort_desc(totals, "total_events")


def _identity_activity_sql(link_cols: str) -> str:
    return f"""
WITH l AS (
  SELECT DISTINCT {link_cols} FROM (
    SELECT identityMap['ECID'][1].id AS ecid, identityMap['CRMID'][1].id AS crmid,
           identityMap['Email'][1].id AS email_hash, identityMap['ECID'][1]."primary" AS is_primary_ecid
    FROM profile_snapshot_export)
  WHERE ecid IS NOT NULL AND crmid IS NOT NULL
), e AS (
  SELECT identityMap['ECID'][1].id AS ecid, "timestamp" AS ts FROM experience_events
  WHERE "timestamp" >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
)
SELECT l.crmid, l.ecid, l.email_hash, COUNT(e.ts) AS total_events
FROM l JOIN e ON l.ecid = e.ecid GROUP BY l.crmid, l.ecid, l.email_hash
ORDER BY total_events DESC
"""


IDENTITY_ACTIVITY_SQL = _identity_activity_sql("ecid, crmid, email_hash, is_primary_ecid")
IDENTITY_ACTIVITY_DEDUPE_SQL = _identity_activity_sql("ecid, crmid, email_hash")


def registered_customers(profiles: DataFrame, events: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Recent registrations whose visitor links to a known customer, per (customer, visitor)."""
    regs = (
        registrations(clock.trailing_window(events, as_of, days))
        .groupBy("ecid")
        .agg(F.min("timestamp").alias("first_registration_ts"), F.count(F.lit(1)).alias("registrations"))
    )
    pairs = identity_links(profiles, with_primary=False).select("crmid", "ecid").distinct()
    return pairs.join(regs, "ecid").select("crmid", "ecid", "first_registration_ts", "registrations")


REGISTERED_CUSTOMERS_SQL = """
WITH p AS (
  SELECT DISTINCT identityMap['CRMID'][1].id AS crmid, identityMap['ECID'][1].id AS ecid
  FROM profile_snapshot_export
), r AS (
  SELECT identityMap['ECID'][1].id AS ecid, "timestamp" AS ts FROM experience_events
  WHERE _acp_year >= 2024 AND "timestamp" >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
    AND eventType = 'web.formFilledOut' AND _myorg.eventName = 'user_registration'
)
SELECT p.crmid, p.ecid, MIN(r.ts) AS first_registration_ts, COUNT(*) AS registrations
FROM p JOIN r ON p.ecid = r.ecid WHERE p.crmid IS NOT NULL GROUP BY p.crmid, p.ecid
"""


def customer_activity_rollup(profiles: DataFrame, events: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Recent activity per customer over all its linked visitors, each event counted once."""
    counts = _events_per_visitor(events, as_of, days)
    pairs = identity_links(profiles, with_primary=False).select("crmid", "ecid").distinct()
    return (
        pairs.join(counts, "ecid")
        .groupBy("crmid")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.sum("n").alias("total_events"),
            F.max("last_ts").alias("last_event_ts"),
        )
    )


CUSTOMER_ACTIVITY_ROLLUP_SQL = """
WITH p AS (
  SELECT DISTINCT identityMap['CRMID'][1].id AS crmid, identityMap['ECID'][1].id AS ecid
  FROM profile_snapshot_export
), e AS (
  SELECT identityMap['ECID'][1].id AS ecid, "timestamp" AS ts FROM experience_events
  WHERE "timestamp" >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
)
SELECT p.crmid, COUNT(DISTINCT p.ecid) AS visitors, COUNT(*) AS total_events, MAX(e.ts) AS last_event_ts
FROM p JOIN e ON p.ecid = e.ecid WHERE p.crmid IS NOT NULL GROUP BY p.crmid
"""


def shared_visitor_conflicts(profiles: DataFrame) -> DataFrame:
    """Visitor ids linked to two or more customers (shared devices), with those customers."""
    pairs = identity_links(profiles, with_primary=False).select("ecid", "crmid").distinct()
    conflicts = (
        pairs.groupBy("ecid")
        .agg(F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("crmid")).alias("crmids"))
        .where(F.col("customers") >= 2)
    )
    rows = (
        profiles.select(ecid().alias("ecid"), crmid().alias("crmid"))
        .where(F.col("ecid").isNotNull() & F.col("crmid").isNotNull())
        .groupBy("ecid")
        .agg(F.count(F.lit(1)).alias("profile_rows"))
    )
    return conflicts.join(rows, "ecid").select("ecid", "customers", "crmids", "profile_rows")


SHARED_VISITOR_CONFLICTS_SQL = """
WITH r AS (
  SELECT identityMap['ECID'][1].id AS ecid, identityMap['CRMID'][1].id AS crmid FROM profile_snapshot_export
), k AS (SELECT * FROM r WHERE ecid IS NOT NULL AND crmid IS NOT NULL)
SELECT ecid, COUNT(DISTINCT crmid) AS customers, list_sort(list_distinct(list(crmid))) AS crmids,
       COUNT(*) AS profile_rows
FROM k GROUP BY ecid HAVING COUNT(DISTINCT crmid) >= 2
"""


def identity_nodes(df: DataFrame) -> DataFrame:
    """Distinct identity sets of a table: one array of node labels ``namespace:id`` per row.

    Every element of the visitor, customer and email namespaces counts (not only
    element 0); other namespaces and NULL ids are ignored.  Repeated identity sets -
    the same visitor on millions of events - collapse before any graph work.
    """
    def labels(ns: str):
        arr = F.coalesce(F.col("identityMap").getItem(ns), F.array().cast("array<struct<id:string,primary:boolean>>"))
        return F.transform(arr, lambda e: F.concat(F.lit(f"{ns}:"), e.getField("id")))

    merged = F.array_distinct(F.filter(F.concat(*[labels(ns) for ns in STITCHED_NAMESPACES]), lambda x: x.isNotNull()))
    # Collapse repeated maps first (cheap, code-generated), then build labels per distinct map.
    maps = df.select(F.map_entries("identityMap").alias("entries")).distinct()
    return (
        maps.select(F.map_from_entries("entries").alias("identityMap"))
        .select(merged.alias("labels"))
        .where(F.size("labels") > 0)
        .distinct()
    )


def stitch_identities(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Persons as connected components of the identity graph over profiles and events.

    Identities on one row are linked.  Each row contributes a star from its smallest
    label to its other labels (never all pairs).  Returns one row per node:
    ``namespace, id, person_id, person_size``, ``person_id`` being the component's
    smallest ``namespace:id`` label by code point.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    # Materialised once: edges, nodes and every propagation round read these sets.
    sets = identity_nodes(profiles).unionByName(identity_nodes(events)).distinct().checkpoint()
    hub = F.array_min("labels")
    edges = sets.select(hub.alias("src"), F.explode("labels").alias("dst")).where(F.col("src") != F.col("dst"))
    nodes = sets.select(F.explode("labels").alias("node")).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("person_size"))
    return comp.join(sizes, "component").select(
        F.regexp_extract("node", r"(?s)^([^:]*):", 1).alias("namespace"),
        F.regexp_extract("node", r"(?s)^[^:]*:(.*)$", 1).alias("id"),
        F.col("component").alias("person_id"),
        "person_size",
    )


def stitched_person_activity(persons: DataFrame, events: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Recent events, visitors, customer ids and last event per stitched person."""
    counts = _events_per_visitor(events, as_of, days)
    visitors = persons.where(F.col("namespace") == "ECID").select(F.col("id").alias("ecid"), "person_id")
    crm = (
        persons.where(F.col("namespace") == "CRMID").groupBy("person_id").agg(F.count(F.lit(1)).alias("crmids"))
    )
    per_person = (
        counts.join(visitors, "ecid")
        .groupBy("person_id")
        .agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("visitors"), F.max("last_ts").alias("last_event_ts"))
    )
    return per_person.join(crm, "person_id", "left").select(
        "person_id", "events", "visitors", F.coalesce("crmids", F.lit(0)).cast("bigint").alias("crmids"), "last_event_ts"
    )


def daily_active_people(persons: DataFrame, events: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per day: distinct active visitors and distinct active stitched persons."""
    window = clock.trailing_window(events, as_of, days, year_partition=None)
    day_visitors = (
        window.select(utc_date(F.col("timestamp")).alias("event_date"), ecid().alias("ecid"))
        .where(F.col("ecid").isNotNull())
        .distinct()
    )
    visitors = persons.where(F.col("namespace") == "ECID").select(F.col("id").alias("ecid"), "person_id")
    per_person = (
        day_visitors.join(visitors, "ecid", "left")
        .groupBy("event_date", "person_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_person.groupBy("event_date").agg(
        F.sum("n").alias("active_visitors"), F.count("person_id").alias("active_people")
    )


_PERSONS_SQL = """
RECURSIVE rows AS (
  SELECT 'p' || CAST(row_number() OVER () AS VARCHAR) AS rid, identityMap FROM profile_snapshot_export
  UNION ALL SELECT 'e' || CAST(row_number() OVER () AS VARCHAR), identityMap FROM experience_events
), labs AS (
  SELECT DISTINCT rid, label FROM (
    SELECT rid, 'ECID:' || x.id AS label FROM rows, UNNEST(identityMap['ECID']) AS t(x)
    UNION ALL SELECT rid, 'CRMID:' || x.id FROM rows, UNNEST(identityMap['CRMID']) AS t(x)
    UNION ALL SELECT rid, 'Email:' || x.id FROM rows, UNNEST(identityMap['Email']) AS t(x)
  ) WHERE label IS NOT NULL
), hubs AS (SELECT rid, MIN(label) AS hub FROM labs GROUP BY rid),
edges AS (
  SELECT DISTINCT h.hub AS a, l.label AS b FROM labs l JOIN hubs h USING (rid)
  UNION SELECT DISTINCT l.label, h.hub FROM labs l JOIN hubs h USING (rid)
), reach(node, label) AS (
  SELECT DISTINCT label, label FROM labs
  UNION SELECT e.b, r.label FROM reach r JOIN edges e ON r.node = e.a
), comp AS (SELECT node, MIN(label) AS person_id FROM reach GROUP BY node),
persons AS (
  SELECT split_part(node, ':', 1) AS namespace, substr(node, strpos(node, ':') + 1) AS id, person_id,
         COUNT(*) OVER (PARTITION BY person_id) AS person_size
  FROM comp
)"""

IDENTITY_STITCHING_SQL = "WITH " + _PERSONS_SQL + "\nSELECT namespace, id, person_id, person_size FROM persons"

STITCHED_PERSON_ACTIVITY_SQL = "WITH " + _PERSONS_SQL + """,
ev AS (
  SELECT identityMap['ECID'][1].id AS ecid, "timestamp" AS ts FROM experience_events
  WHERE "timestamp" >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
), crm AS (SELECT person_id, COUNT(*) AS crmids FROM persons WHERE namespace = 'CRMID' GROUP BY person_id)
SELECT p.person_id, COUNT(*) AS events, COUNT(DISTINCT ev.ecid) AS visitors, COALESCE(MAX(crm.crmids), 0) AS crmids,
       MAX(ev.ts) AS last_event_ts
FROM ev JOIN persons p ON p.namespace = 'ECID' AND p.id = ev.ecid
LEFT JOIN crm ON crm.person_id = p.person_id
GROUP BY p.person_id
"""

DAILY_ACTIVE_PEOPLE_SQL = "WITH " + _PERSONS_SQL + """,
ev AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, identityMap['ECID'][1].id AS ecid
  FROM experience_events WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT ev.event_date, COUNT(DISTINCT ev.ecid) AS active_visitors, COUNT(DISTINCT p.person_id) AS active_people
FROM ev LEFT JOIN persons p ON p.namespace = 'ECID' AND p.id = ev.ecid
WHERE ev.ecid IS NOT NULL GROUP BY ev.event_date
"""


def customer_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per customer id: latest name and country, all visitor ids and email hashes.

    "Latest" goes by modification time, a missing one being the oldest; ties take the
    greatest value.  Lists are distinct and sorted, empty if nothing is known.
    """
    name, changed = F.col("person.name"), F.col("_repo.modifyDate").alias("changed")
    named = name.getField("firstName").isNotNull() | name.getField("lastName").isNotNull()
    country = F.col("homeAddress.countryCode")

    def ids(namespace: str):
        found = F.transform(F.col("identityMap").getItem(namespace), lambda i: i.getField("id"))
        return F.collect_set(F.array_compact(found))

    def merged(sets: str):
        return F.array_sort(F.array_distinct(F.flatten(sets)))

    return (
        profiles.withColumn("crmid", crmid()).where("crmid is not null").groupBy("crmid").agg(
            F.max(F.when(named, F.struct(changed, name.getField("firstName").alias("first"), name.getField("lastName").alias("last")))).alias("name"),
            F.max(F.when(country.isNotNull(), F.struct(changed, country.alias("code")))).alias("country"),
            ids(VISITOR).alias("visitors"), ids(EMAIL).alias("emails"),
            F.min("_repo.createDate").alias("created_at"), F.max("_repo.modifyDate").alias("modified_at"),
        ).select(
            "crmid", F.col("name.first").alias("first_name"), F.col("name.last").alias("last_name"),
            F.col("country.code").alias("country_code"), merged("visitors").alias("ecids"),
            merged("emails").alias("email_hashes"), "created_at", "modified_at",
        )
    )
