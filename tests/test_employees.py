"""Employee change-feed folds against sequential replays in plain Python."""

import os

import duckdb
import pyarrow.parquet as pq

from tests.conftest import data_root
from veilwork.operators import employees as E
from veilwork.plans.plain_sql import CURRENT_EMPLOYEES
from veilwork.sources.tables import read_table

VALS = ["full_name", "salary", "dept_id", "title", "security_level"]


def rows_of(d, table):
    return pq.read_table(f"{d}/{table}.parquet").to_pylist()


def current(d):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW employees AS SELECT * FROM read_parquet('{d}/employees.parquet')")
    cols = ["emp_id", *VALS, "loaded_at"]
    return {r[0]: dict(zip(cols, r)) for r in
            con.execute(f"WITH {CURRENT_EMPLOYEES} SELECT * FROM current_employees").fetchall()}


def changes(d):
    seen, out = set(), []
    for r in rows_of(d, "employee_updates"):
        if r["update_id"] not in seen:
            seen.add(r["update_id"])
            out.append(r)
    return sorted(out, key=lambda r: (r["changed_at"], r["update_id"]))


def valid(r):
    return (r["full_name"] is not None and r["salary"] is not None and len(r["full_name"]) <= 100
            and (r["title"] is None or len(r["title"]) <= 50))


def replay(rows, feed):
    """Apply changes one by one, in order."""
    for c in feed:
        k = c["emp_id"]
        if c["op"] == "INSERT":
            rows[k] = {"emp_id": k, **{v: c[v] for v in VALS}, "loaded_at": c["changed_at"]}
        elif c["op"] == "DELETE":
            rows.pop(k, None)
        elif c["op"] == "UPDATE" and k in rows:
            for v in c["changed_columns"] or []:
                if v in VALS:
                    rows[k][v] = c[v]
            rows[k]["loaded_at"] = c["changed_at"]


def test_apply_changes_matches_replay(spark):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root(), folder)
        rows = current(d)
        replay(rows, changes(d))
        want = {k: tuple(r[c] for c in ["emp_id", *VALS, "loaded_at"]) for k, r in rows.items() if valid(r)}
        cur = E.current_employees(read_table(spark, d, "employees"))
        good, _ = E.split_valid(E.apply_changes(cur, read_table(spark, d, "employee_updates")))
        got = {r.emp_id: tuple(r) for r in good.collect()}
        assert got == want


def test_current_employees_ignore_bad_rows(spark):
    # Made-up rows: a newer bad reload must not displace the older good row.
    import datetime as dt
    from decimal import Decimal

    from veilwork.sources.tables import SCHEMAS

    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        (1, "Ann", Decimal("10.0000"), 10, "Clerk", 1, t0),
        (1, None, Decimal("99.0000"), 10, "Clerk", 1, t1),
        (1, "Ann", Decimal("10.0000"), 10, "Clerk", 1, t0),
        (2, "Bo", Decimal("5.0000"), None, "x" * 51, 0, t1),
        (3, "Cy", Decimal("7.0000"), 20, None, None, t0),
        (3, "Cy", Decimal("8.0000"), 20, None, None, t0),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["employees"])
    got = {r.emp_id: r.salary for r in E.current_employees(df).collect()}
    assert got == {1: Decimal("10.0000"), 3: Decimal("8.0000")}


def test_update_stored_rows_matches_replay(spark):
    d = os.path.join(data_root(), "sf0.01")
    stored = {tuple(r.values()) for r in pq.read_table(f"{d}/employees.parquet").to_pylist()}
    cols = ["emp_id", *VALS, "loaded_at"]
    rows = [dict(zip(cols, r)) for r in stored]
    by_emp = {}
    for r in rows:
        by_emp.setdefault(r["emp_id"], []).append(r)
    for c in changes(d):
        if c["op"] != "UPDATE" or c["emp_id"] not in by_emp:
            continue
        for r in by_emp[c["emp_id"]]:
            for v in c["changed_columns"] or []:
                if v in VALS:
                    r[v] = c[v]
            r["loaded_at"] = c["changed_at"]
    want = sorted((tuple(r[c] for c in cols) for r in rows), key=repr)
    got = E.update_stored_rows(read_table(spark, d, "employees"), read_table(spark, d, "employee_updates"))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want
