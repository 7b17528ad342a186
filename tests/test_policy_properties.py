"""Properties of the policy operators on small made-up graphs and logs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from veilwork.operators import policy as P

NODES = ["u1", "u2", "r1", "r2", "r3", "r4"]
edge_lists = st.lists(st.tuples(st.sampled_from(NODES), st.sampled_from(NODES[2:])),
                      min_size=1, max_size=12, unique=True)


def bfs(edges):
    out = {}
    adj = {}
    for m, r in edges:
        adj.setdefault(m, set()).add(r)
    for p in {m for m, _ in edges}:
        depth, frontier, seen = 1, set(adj.get(p, ())), set()
        while frontier:
            for x in frontier:
                if x != p and (p, x) not in out:
                    out[(p, x)] = depth
            seen |= frontier
            frontier = {y for x in frontier for y in adj.get(x, ())} - seen
            depth += 1
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(edge_lists)
def test_closure_matches_bfs_and_terminates_on_cycles(spark, edges):
    df = spark.createDataFrame(edges, "member string, role_name string")
    got = {(r.principal, r.role_name): r.depth for r in P.role_closure(df).collect()}
    assert got == bfs(edges)
    # Closing the closure again adds no pair.
    again = P.role_closure(spark.createDataFrame(list(got), "member string, role_name string"))
    assert {(r.principal, r.role_name) for r in again.collect()} == set(got)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["GRANT", "DENY", "REVOKE"]), st.sampled_from(["r1", "u1"]),
                          st.sampled_from([None, "a", "b"])), min_size=1, max_size=8),
       st.sampled_from([None, "a", "b"]))
def test_adding_a_deny_never_adds_a_privilege(spark, events, deny_col):
    t = dt.datetime(2026, 1, 1)
    schema = ("seq bigint, op string, grantee string, action string, object_name string, "
              "column_name string, logged_at timestamp_ntz")
    rows = [(i, op, g, "SELECT", "t", c, t) for i, (op, g, c) in enumerate(events)]
    me = spark.createDataFrame([(0, "ADD", "u1", "r1", t)],
                               "seq bigint, op string, member string, role_name string, logged_at timestamp_ntz")
    oc = spark.createDataFrame([("t", "TABLE", "dbo", "a", None, None), ("t", "TABLE", "dbo", "b", None, None)],
                               "object_name string, object_kind string, owner string, column_name string, "
                               "source_object string, source_column string")
    base = P.entitlements(me, spark.createDataFrame(rows, schema), oc)["privileges"]
    more = P.entitlements(me, spark.createDataFrame(rows + [(99, "DENY", "r1", "SELECT", "t", deny_col, t)],
                                                    schema), oc)["privileges"]
    before = {tuple(r) for r in base.collect()}
    after = {tuple(r) for r in more.collect()}
    assert after <= before
    assert not [r for r in after if r[0] in ("u1", "r1") and (deny_col is None or r[3] == deny_col)]


def test_current_permissions_rules(spark):
    t = dt.datetime(2026, 1, 1)
    schema = ("seq bigint, op string, grantee string, action string, object_name string, "
              "column_name string, logged_at timestamp_ntz")
    rows = [
        (1, "GRANT", "r", "SELECT", "t", None, t),
        (1, "DENY", "r", "SELECT", "t", None, t),      # same seq: DENY wins
        (2, "GRANT", "r", "INSERT", "t", None, t),
        (3, "REVOKE", "r", "INSERT", "t", None, t),    # REVOKE removes, is not a DENY
        (4, "GRANT", "q", "SELECT", "v", "c", t),
        (5, "DROP", None, None, "v", None, t),         # drop clears earlier entries of v
        (6, "GRANT", "q", "UPDATE", "v", None, t),     # later grant stands
        (6, "GRANT", "q", "UPDATE", "v", None, t),     # repeated row
    ]
    got = {(r.grantee, r.action, r.object_name, r.column_name, r.state, r.seq)
           for r in P.current_permissions(spark.createDataFrame(rows, schema).distinct()).collect()}
    assert got == {("r", "SELECT", "t", None, "DENY", 1), ("q", "UPDATE", "v", None, "GRANT", 6)}
    as_of = {r.action for r in P.current_permissions(spark.createDataFrame(rows, schema), as_of=2).collect()}
    assert as_of == {"SELECT", "INSERT"}


def test_memberships_fold(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, "DROP", "a", "x", t), (2, "ADD", "b", "x", t), (3, "DROP", "b", "x", t),
            (4, "ADD", "b", "x", t), (5, "ADD", "c", "x", t), (6, "DROP", "c", "x", t)]
    df = spark.createDataFrame(rows, "seq bigint, op string, member string, role_name string, logged_at timestamp_ntz")
    got = {tuple(r) for r in P.current_memberships(df).collect()}
    assert got == {("b", "x", 4)}
    assert {tuple(r) for r in P.current_memberships(df, as_of=5).collect()} == {("b", "x", 4), ("c", "x", 5)}
