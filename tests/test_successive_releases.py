"""Successive monthly releases against a replay that publishes every month as a whole."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.conftest import data_root
from tests.test_employees import changes, current, replay, valid
from veilwork.operators.employees import monthly_states
from veilwork.operators.successive import successive_release_audit
from veilwork.plans import releases
from veilwork.sources.tables import SCHEMAS


def revealed(rows, feed, k=3):
    """Publish before and after each month, and compare."""
    people = lambda: {e: (r["dept_id"], r["salary"]) for e, r in rows.items() if valid(r)}
    found, months = [], defaultdict(list)
    for c in feed:
        months[c["changed_at"].date().replace(day=1)].append(c)
    for month in sorted(months):
        before = people()
        replay(rows, months[month])
        after = people()
        for dept in {d for d, _ in [*before.values(), *after.values()]}:
            old, new = ({e: s for e, (d, s) in x.items() if d == dept} for x in (before, after))
            altered = [e for e in old.keys() | new.keys() if old.get(e) != new.get(e)]
            if len(altered) == 1 and min(len(old), len(new)) >= k:
                e, = altered
                change = "JOINED" if e not in old else "LEFT" if e not in new else "CHANGED"
                value = {"JOINED": new.get(e), "LEFT": old.get(e)}.get(change)
                found.append((month, dept, e, change, new[e] - old[e] if value is None else value))
    return sorted(found, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_audit_equals_replay(spark, folder):
    d = os.path.join(data_root(), folder)
    found = releases.successive_release_audit(spark, d)
    assert found.schema["revealed"].dataType.simpleString() == "decimal(20,4)"
    assert sorted(map(tuple, found.collect()), key=repr) == revealed(current(d), changes(d))


def test_moves_undone_changes_and_small_groups(spark):
    # Made-up staff: departments 1 and NULL have four people each, department 2 has two.
    at = lambda month, day=1: dt.datetime(2026, month, day)
    depts = [1, 1, 1, 1, None, None, None, None, 2, 2]
    staff = [(i, f"P{i}", Decimal(100 + i), dept, "Clerk", 0, at(1)) for i, dept in enumerate(depts)]
    # emp_id, time, op, salary, department, changed columns
    feed = [(0, at(2), "UPDATE", None, None, ["dept_id"]),                                    # moves from 1 to NULL
            (1, at(3), "UPDATE", Decimal(7), None, ["salary"]), (1, at(3, 9), "UPDATE", Decimal(101), None, ["salary"]),
            (2, at(4), "UPDATE", Decimal(90), None, ["salary"]),
            (3, at(5), "UPDATE", None, None, ["salary"]),                                     # leaves 1, which is too small then
            (8, at(6), "UPDATE", Decimal(1), None, ["salary"]),                               # too small all along
            (4, at(7), "DELETE", None, None, None), (5, at(7), "DELETE", None, None, None),   # two at once
            (20, at(8), "INSERT", Decimal(55), None, None)]
    updates = [dict(dict.fromkeys(SCHEMAS["employee_updates"].names), update_id=i, emp_id=e, changed_at=t, changed_by="x", op=op,
                    full_name="N", salary=s, dept_id=d, changed_columns=c) for i, (e, t, op, s, d, c) in enumerate(feed)]
    people = spark.createDataFrame(staff, SCHEMAS["employees"])
    sent = spark.createDataFrame([tuple(u.values()) for u in [*reversed(updates), updates[0]]], SCHEMAS["employee_updates"])
    found = successive_release_audit(monthly_states(people, sent), "dept_id", "salary").collect()
    want = revealed({r[0]: dict(zip(SCHEMAS["employees"].names, r)) for r in staff}, updates)
    assert sorted(map(tuple, found), key=repr) == want
    assert [(r[0].month, r[2], r[3]) for r in want] == [(2, 0, "LEFT"), (2, 0, "JOINED"), (4, 2, "CHANGED"), (8, 20, "JOINED")]
    assert successive_release_audit(monthly_states(people, sent.limit(0)), "dept_id", "salary").collect() == []
