"""Identity reports and stitching on hand-built rows, stitching also against a
brute-force union-find over the smoke tables."""

from __future__ import annotations


from eventlens.functions.identity import STITCHED_NAMESPACES
from eventlens.operators.components import connected_components
from eventlens.plans import identity
from eventlens.sources import read_events, read_profiles
from tests.builders import event, events_df, ids, profile, profiles_df

AS_OF = "2024-01-31 00:00:00"


def test_flag_fan_out_counts_twice_unless_deduped(spark):
    profs = profiles_df(spark, [
        profile({"ECID": [("v1", True)], "CRMID": ids("c1")}),
        profile({"ECID": [("v1", False)], "CRMID": ids("c1")}),
        profile({"ECID": [("v1", True)], "CRMID": ids("c1")}),
        profile({"ECID": ids("idle"), "CRMID": ids("c2")}),
        profile({"ECID": ids("v1"), "CRMID": ids("c3"), "Email": ids("m3")}),
    ])
    evs = events_df(spark, [event(str(i), "2024-01-30 10:00:00", identity="v1") for i in range(3)])
    plain = {(r.crmid, r.email_hash): r.total_events for r in identity.identity_activity(profs, evs, AS_OF).collect()}
    dedup = {(r.crmid, r.email_hash): r.total_events
             for r in identity.identity_activity(profs, evs, AS_OF, dedupe_links=True).collect()}
    assert plain == {("c1", None): 6, ("c3", "m3"): 3}
    assert dedup == {("c1", None): 3, ("c3", "m3"): 3}


def test_shared_visitor_conflicts_lists_sorted_customers(spark):
    profs = profiles_df(spark, [
        profile({"ECID": ids("dev"), "CRMID": ids("z")}),
        profile({"ECID": ids("dev"), "CRMID": ids("a")}),
        profile({"ECID": ids("dev"), "CRMID": ids("a")}),
        profile({"ECID": ids("solo"), "CRMID": ids("s")}),
    ])
    out = identity.shared_visitor_conflicts(profs).collect()
    assert [(r.ecid, r.customers, r.crmids, r.profile_rows) for r in out] == [("dev", 2, ["a", "z"], 3)]


def _union_find(sets):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for labels in sets:
        labels = list(labels)
        for lab in labels:
            find(lab)
        for lab in labels[1:]:
            a, b = find(labels[0]), find(lab)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_components_match_union_find_on_chains(spark):
    edges = [("n%03d" % i, "n%03d" % (i + 1)) for i in range(40)] + [("x2", "x1"), ("y", "y")]
    e = spark.createDataFrame(edges, "src string, dst string")
    nodes = spark.createDataFrame([("n000",), ("lonely",)], "node string")
    got = {r.node: r.component for r in connected_components(nodes, e).collect()}
    expected = _union_find([list(p) for p in edges] + [["lonely"], ["n000"]])
    assert got == expected


def test_stitching_matches_union_find_on_smoke_tables(spark, sf0001):
    profs, evs = read_profiles(spark, sf0001), read_events(spark, sf0001)
    persons = identity.stitch_identities(profs, evs)
    got = {(r.namespace, r.id): (r.person_id, r.person_size) for r in persons.collect()}
    sets = [r.labels for r in identity.identity_nodes(profs).unionByName(identity.identity_nodes(evs)).collect()]
    comp = _union_find(sets)
    sizes = {}
    for lab, root in comp.items():
        sizes[root] = sizes.get(root, 0) + 1
    expected = {tuple(lab.split(":", 1)): (root, sizes[root]) for lab, root in comp.items()}
    assert got == expected
    assert {ns for ns, _ in got} <= set(STITCHED_NAMESPACES)


def test_stitched_activity_counts_cross_device_once(spark):
    profs = profiles_df(spark, [profile({"ECID": ids("phone", "laptop"), "CRMID": ids("c1")})])
    evs = events_df(spark, [
        event("1", "2024-01-30 10:00:00", identity="phone"),
        event("2", "2024-01-30 11:00:00", identity="laptop"),
        event("3", "2024-01-30 12:00:00", identity={"ECID": ids("tablet"), "Email": ids("m")}),
        event("4", "2024-01-30 12:30:00", identity={"ECID": ids("laptop"), "Email": ids("m")}),
    ])
    persons = identity.stitch_identities(profs, evs)
    out = identity.stitched_person_activity(persons, evs, AS_OF).collect()
    assert [(r.person_id, r.events, r.visitors, r.crmids) for r in out] == [("CRMID:c1", 4, 3, 1)]
    daily = identity.daily_active_people(persons, evs, AS_OF).collect()
    assert [(r.active_visitors, r.active_people) for r in daily] == [(3, 1)]
