"""Access jobs without a single SQL statement, checked against plain Python or DuckDB."""

import os
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.compare import normalize
from tests.conftest import data_root
from tests.test_authorize import Policy
from veilwork.plans import access
from veilwork.plans.plain_sql import CLOSURE, LIVE_EDGES, LIVE_PERMS, PRIVILEGES

FDS = [("FD1", {"emp_id"}, "dept_name"), ("FD2", {"title"}, "grade"),
       ("FD3", {"dept_name", "grade"}, "bonus")]


def close(attrs, fds=FDS):
    known, rounds, r = set(attrs), {a: 0 for a in attrs}, 0
    while True:
        r += 1
        new = {rhs for _, lhs, rhs in fds if lhs <= known and rhs not in known}
        if not new:
            return rounds
        for a in new:
            rounds[a] = r
        known |= new


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def privileges_sql(d, cut=None):
    con = duckdb.connect()
    for t in ("member_events", "perm_events", "object_columns", "logins", "access_log"):
        where = f" WHERE logged_at < TIMESTAMP '{cut}'" if cut and t in ("member_events", "perm_events") else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet'){where}")
    return con, f"WITH RECURSIVE {LIVE_EDGES}, {CLOSURE}, {LIVE_PERMS}, {PRIVILEGES} "


def test_fd_break_options_brute_force(spark, d):
    sets = defaultdict(set)
    for r in access.request_attributes(spark, d).collect():
        sets[r.request_id].update(r.attrs)
    want = set()
    for rid, s in sets.items():
        if "bonus" not in close(s):
            continue
        if "bonus" in s:
            want.add((rid, "attribute", "bonus"))
            continue
        for a in s:
            if "bonus" not in close(s - {a}):
                want.add((rid, "attribute", a))
        for f in FDS:
            if "bonus" not in close(s, [x for x in FDS if x != f]):
                want.add((rid, "dependency", f[0]))
    got = {tuple(r) for r in access.fd_break_options(spark, d).collect()}
    assert got == want and want


def test_principal_inference_exposure(spark, d):
    con, ctes = privileges_sql(d)
    rows = con.execute(ctes + "SELECT principal, lower(column_name) FROM privileges WHERE action = 'SELECT' "
                       "AND column_name IS NOT NULL AND principal IN (SELECT user_name FROM logins)").fetchall()
    sets = defaultdict(set)
    for p, c in rows:
        sets[p].add(c)
    want = {}
    for u, s in sets.items():
        cl = close(s)
        if "bonus" in cl and "bonus" not in s:
            want[u] = cl["bonus"]
    got = {r.user_name: r.rounds for r in access.principal_inference_exposure(spark, d).collect()}
    assert got == want


def test_privilege_diff(spark, d):
    q = "SELECT principal, action, object_name, column_name FROM privileges"
    con_b, ctes = privileges_sql(d, cut="2026-07-01 00:00:00")
    before = set(con_b.execute(ctes + q).fetchall())
    con_a, ctes = privileges_sql(d)
    after = set(con_a.execute(ctes + q).fetchall())
    want = {(*k, "GAINED") for k in after - before} | {(*k, "LOST") for k in before - after}
    got = {tuple(r) for r in access.privilege_diff(spark, d).collect()}
    assert got == want and want


def test_unused_privileges(spark, d):
    con, ctes = privileges_sql(d)
    sql = ctes + """,
    req AS (SELECT * FROM (SELECT a.*, l.user_name, row_number() OVER (PARTITION BY request_id) AS rn
            FROM access_log a JOIN logins l USING (login)) WHERE rn = 1),
    items AS (
      SELECT r.user_name, r.action, c.object_name, c.column_name FROM req r
      JOIN cat c ON c.object_name = r.object_name WHERE r.columns IS NULL OR len(r.columns) = 0
      UNION
      SELECT r.user_name, r.action, c.object_name, c.column_name
      FROM (SELECT user_name, action, object_name, unnest(columns) AS col FROM req WHERE len(columns) > 0) r
      JOIN cat c ON c.object_name = r.object_name AND lower(c.column_name) = lower(r.col))
    SELECT p.principal, p.action, p.object_name, p.column_name FROM privileges p
    WHERE p.principal IN (SELECT user_name FROM logins) AND NOT EXISTS (
      SELECT 1 FROM items i WHERE i.user_name = p.principal AND i.action = p.action
        AND i.object_name = p.object_name AND i.column_name IS NOT DISTINCT FROM p.column_name)"""
    want = Counter(con.execute(sql).fetchall())
    got = Counter(tuple(r) for r in access.unused_privileges(spark, d).collect())
    assert got == want


def test_write_employees_as(spark):
    d = os.path.join(data_root(), "sf0.001")
    pol = Policy(d)
    users = {r["login"]: r["user_name"] for r in pq.read_table(f"{d}/logins.parquet").to_pylist()}
    want = {}
    for r in pq.read_table(f"{d}/employee_updates.parquet").to_pylist():
        if r["op"] != "INSERT" or r["update_id"] in want:
            continue
        author = users.get(r["changed_by"])
        ok = pol.decide(author, "INSERT", "employees", None, r["changed_at"]) == "ALLOW"
        want[r["update_id"]] = (r["emp_id"], author, "ACCEPTED" if ok else "REFUSED")
    got = {r.update_id: (r.emp_id, r.author, r.outcome) for r in access.write_employees_as(spark, d).collect()}
    assert got == want
    assert {v[2] for v in want.values()} == {"ACCEPTED", "REFUSED"}


def test_request_summaries_agree_with_decisions(spark, d):
    dec = access.decided_requests(spark, d).collect()
    per_obj = defaultdict(Counter)
    users = defaultdict(set)
    for r in dec:
        per_obj[r.object_name][r.decision] += 1
        if r.user_name is not None:
            users[r.object_name].add(r.user_name)
    for r in access.object_access_summary(spark, d).collect():
        c = per_obj[r.object_name]
        assert (r.allowed, r.denied, r.no_grant, r.users) == (
            c["ALLOW"], c["DENIED"], c["NO_GRANT"], len(users[r.object_name]))
    readers = defaultdict(set)
    for r in dec:
        if r.decision == "ALLOW" and r.action == "SELECT":
            readers[r.object_name].add(r.user_name)
    est = {r.object_name: r.readers_estimate for r in access.approx_distinct_readers(spark, d).collect()}
    assert est.keys() == readers.keys()
    for o, u in readers.items():
        exact = len(u)
        assert abs(est[o] - exact) <= (1 if exact < 20 else 0.05 * exact)
    daily = Counter()
    for r in dec:
        daily[(normalize(r.requested_at.date()), r.user_name, r.object_name, r.decision)] += 1
    for r in access.denied_requests_daily(spark, d).collect():
        k = (normalize(r.day), r.user_name, r.object_name)
        assert r.denied == daily[(*k, "DENIED")] and r.no_grant == daily[(*k, "NO_GRANT")]
        assert r.total == sum(daily[(*k, x)] for x in ("ALLOW", "DENIED", "NO_GRANT"))
