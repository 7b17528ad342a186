"""Cascades, generalization, dependency discovery, linkage chains and lasting pseudonyms against plain replays."""

import os
from collections import defaultdict
from itertools import combinations

import pytest

from tests.conftest import data_root
from tests.test_employees import current, rows_of
from veilwork.operators.cascade import disclosure_cascade
from veilwork.plans import releases


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def d(request):
    return os.path.join(data_root(), request.param)


def cascade(cohorts):
    cohorts, rounds = {frozenset(c) for c in cohorts}, {}
    while True:
        new = {next(iter(c)) for c in cohorts if len(c) == 1} | {x for c in cohorts for x in c if c - {x} in cohorts}
        if not new:
            return rounds
        rounds |= dict.fromkeys(new, max(rounds.values(), default=0) + 1)
        cohorts = {c - new for c in cohorts}


def both_rounds(cohorts, k=3):
    early, late = cascade(cohorts), cascade([c for c in cohorts if len(c) >= k])
    return {x: (r, late.get(x)) for x, r in early.items()}


def test_cascade_equals_replay(spark, d):
    staff = set(current(d))
    cohorts = [staff & set(q["member_ids"]) for q in rows_of(d, "aggregate_queries") if q["statistic"] != "COUNT"]
    found = {r["emp_id"]: (r["round"], r["k_round"]) for r in releases.salary_disclosure_cascade(spark, d).collect()}
    assert found == both_rounds(cohorts)


def test_cascade_over_several_rounds(spark):
    # A chain: each person becomes known only once the one before is.
    cohorts = [{1}, {5}, {1, 5, 6}, {5, 6, 7}, {2, 6, 7}, {2, 7, 8}, {2, 7, 8}, {12, 13}, {20, 21, 22}, {20, 21, 22, 23}, {20, 23, 24}]
    members = spark.createDataFrame([(q, x) for q, c in enumerate(cohorts) for x in c], "query_id long, emp_id long")
    found = {r["emp_id"]: (r["round"], r["k_round"]) for r in disclosure_cascade(members, 3).collect()}
    assert found == both_rounds(cohorts) and max(r for r, _ in found.values()) > 2
    assert disclosure_cascade(members.limit(0), 3).collect() == []


def split(rows, k):
    """Parts of ``rows`` at the medians, NULL lowest."""
    key = lambda v: (v is not None, v if v is not None else 0)
    for at in sorted(range(3), key=lambda i: (-len({r[i] for r in rows}), i)):
        values = sorted((r[at] for r in rows), key=key)
        median = values[(len(values) + 1) // 2 - 1]
        low = [r for r in rows if key(r[at]) <= key(median)]
        if len(low) >= k and len(rows) - len(low) >= k:
            return split(low, k) + split([r for r in rows if key(r[at]) > key(median)], k)
    ends = [f((r[i] for r in rows), key=key) for i in range(3) for f in (min, max)]
    return [(*ends, r[3]) for r in rows]


def test_generalization_equals_recursion(spark, d):
    people = [(r["dept_id"], r["title"], r["security_level"], r["salary"]) for r in current(d).values()]
    found = sorted(repr(tuple(r)) for r in releases.generalized_salary_release(spark, d).collect())
    assert found == sorted(map(repr, split(people, 3)))


def minimal_dependencies(rows, names):
    width, found = range(len(names)), []
    for size in range(len(names)):
        for xs in combinations(width, size):
            for a in set(width) - set(xs):
                if any(b == a and set(ys) <= set(xs) for ys, b in found):
                    continue
                seen = {}
                if all(seen.setdefault(tuple(r[x] for x in xs), r[a]) == r[a] for r in rows):
                    found.append((xs, a))
    return {(",".join(sorted(names[x] for x in xs)), names[a]) for xs, a in found}


def test_discovery_in_employees(spark, d):
    titles, bonuses = defaultdict(list), defaultdict(list)
    for t in rows_of(d, "titles"):
        titles[t["title_name"]] += [t["grade"]] if t["grade"] is not None else []
    for b in rows_of(d, "bonus_map"):
        bonuses[b["dept_id"], b["grade"]] += [b["bonus"]] if b["bonus"] is not None else []
    departments = {r["dept_id"]: r["dept_name"] for r in rows_of(d, "departments")}
    people = []
    for r in current(d).values():
        grade = min(titles.get(r["title"], ()), default=None) if r["title"] is not None else None
        bonus = None if None in (r["dept_id"], grade) else min(bonuses.get((r["dept_id"], grade), ()), default=None)
        people.append((r["emp_id"], r["full_name"], r["salary"], r["dept_id"], r["title"], r["security_level"],
                       departments.get(r["dept_id"]), grade, bonus))
    names = ["emp_id", "full_name", "salary", "dept_id", "title", "security_level", "dept_name", "grade", "bonus"]
    assert set(map(tuple, releases.discover_dependencies(spark, d).collect())) == minimal_dependencies(people, names)
