"""restrict_queries against a sequential replay written in plain Python."""

import os

import duckdb

from tests.conftest import data_root
from veilwork.operators import query_guard
from veilwork.plans.plain_sql import CURRENT_EMPLOYEES
from veilwork.plans.releases import restrict_queries


def replay(data_dir: str, k: int = 3) -> dict:
    con = duckdb.connect()
    for t in ("employees", "aggregate_queries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    current = {r[0] for r in con.execute(f"WITH {CURRENT_EMPLOYEES} SELECT emp_id FROM current_employees").fetchall()}
    n_pop = len(current)
    rows = con.execute("SELECT query_id, member_ids FROM aggregate_queries ORDER BY submitted_at, query_id").fetchall()
    accepted = []
    out = {}
    for qid, ids in rows:
        c = {i for i in ids if i in current}
        n = len(c)
        if n < k or n > n_pop - k:
            out[qid] = (n, "REFUSE_SIZE", None)
            continue
        block = next((pid for pid, pc in accepted if len(c & pc) >= min(n, len(pc)) - 1), None)
        if block is None:
            accepted.append((qid, c))
            out[qid] = (n, "ACCEPT", None)
        else:
            out[qid] = (n, "REFUSE_OVERLAP", block)
    return out


def test_restrict_queries_matches_replay(spark):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root(), folder)
        want = replay(d)
        got = {r.query_id: (r.cohort_size, r.decision, r.blocking_query_id)
               for r in restrict_queries(spark, d).collect()}
        assert got == want
        accepted = [q for q, v in got.items() if v[1] == "ACCEPT"]
        assert len(accepted) > 0


def test_a_cohort_submitted_many_times_gives_no_pairs(spark, monkeypatch):
    people = spark.range(100).withColumnRenamed("id", "emp_id")
    asked = spark.range(3000).selectExpr(
        "id as query_id", "if(id % 3 = 0, array(1L, 2L, 3L, 4L), array(4L, 3L, 2L, 1L, 1L, 5L)) as member_ids",
        "timestamp_ntz'2026-01-01 00:00:00' as submitted_at")
    seen = []
    find = query_guard.conflicts
    monkeypatch.setattr(query_guard, "conflicts", lambda *a: seen.append(find(*a)) or seen[-1])
    got = {r["query_id"]: (r["decision"], r["blocking_query_id"])
           for r in query_guard.restrict_queries(asked, people).collect()}
    assert got == {0: ("ACCEPT", None), **{i: ("REFUSE_OVERLAP", 0) for i in range(1, 3000)}}
    assert seen[0].count() == 1


def test_only_cohorts_that_nearly_repeat_each_other_are_counted_member_by_member(spark, monkeypatch):
    # Each of sixty groups shares one member with the next; a large cohort holds half of each group.
    people = spark.range(700).withColumnRenamed("id", "emp_id")
    groups = [list(range(i * 9, i * 9 + 10)) for i in range(60)]
    near = [[*groups[5][:9], 699], groups[7][:9]]
    half = [m for m in range(541) if m % 2]
    asked = spark.createDataFrame(list(enumerate([*groups, half, *near])), "query_id long, member_ids array<long>").selectExpr(
        "*", "timestamp_ntz'2026-01-01 00:00:00' as submitted_at")
    counted = []
    keep = query_guard.materialize
    monkeypatch.setattr(query_guard, "materialize", lambda df: counted.append(keep(df)) or counted[-1])
    got = {r["query_id"]: (r["decision"], r["blocking_query_id"])
           for r in query_guard.restrict_queries(asked, people).collect()}
    assert got == {**{i: ("ACCEPT", None) for i in range(61)}, 61: ("REFUSE_OVERLAP", 5), 62: ("REFUSE_OVERLAP", 7)}
    pairs = next(df for df in counted if "big_id" in df.columns)
    assert {frozenset((r["small_id"], r["big_id"])) for r in pairs.collect()} >= {frozenset((61, 5)), frozenset((62, 7))}
    assert pairs.count() < 30
