"""Laws of the jobs whose values are open: pseudonyms, noise, positions, mining."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from veilwork.plans import releases
from veilwork.plans.common import employees_now, table


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def ids_of(df):
    return [r[0] for r in df.select("name_public_id").collect()] + \
        [r[0] for r in df.select("salary_public_id").collect()]


def test_noise_is_bounded_and_reproducible(spark, d):
    a = {r.dept_id: (r.noisy_sum, r.noisy_count) for r in releases.noisy_department_salaries(spark, d).collect()}
    b = {r.dept_id: (r.noisy_sum, r.noisy_count) for r in releases.noisy_department_salaries(spark, d).collect()}
    assert a == b
    cur = employees_now(spark, d)
    truth = {r.dept_id: (float(r.s), r.n) for r in cur.groupBy("dept_id").agg(
        F.sum(F.least(F.greatest("salary", F.lit(0)), F.lit(300000))).alias("s"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert a.keys() == truth.keys()
    for k, (s, n) in a.items():
        assert abs(s - truth[k][0]) <= 12_000_000 and abs(n - truth[k][1]) <= 40
    assert len({round(s - truth[k][0], 3) for k, (s, _) in a.items()}) > len(a) // 2


def test_role_mining_reproduces_direct_grants(spark, d):
    from veilwork.operators.policy import current_permissions
    from veilwork.plans.access import role_mining
    from veilwork.sources.tables import last_output

    grant = ["action", "object_name", "column_name"]
    users = table(spark, d, "logins").select(F.col("user_name").alias("grantee"))
    direct = {tuple(r) for r in current_permissions(table(spark, d, "perm_events").distinct())
              .where("state = 'GRANT'").join(users, "grantee", "left_semi").select("grantee", *grant).collect()}
    roles = role_mining(spark, d)
    given = last_output(spark, "role_mining", "assignments")
    rebuilt = [tuple(r) for r in given.join(roles, "candidate_role").select("user_name", *grant).collect()]
    assert len(rebuilt) == len(direct) and set(rebuilt) == direct
    assert roles.select("candidate_role").distinct().count() <= len({tuple(what) for _, *what in direct})


def test_role_mining_shares_roles_between_different_grant_sets(spark):
    from veilwork.operators.policy import mine_roles

    # Made for this test: user i holds the pair of grants k where bit k of i is set, so 7 grant sets need 3 roles.
    rows = [(f"u{i}", action, f"t{k}", None, "GRANT") for i in range(1, 8) for k in range(3) if i >> k & 1
            for action in ("SELECT", "INSERT")]
    entries = spark.createDataFrame(rows, "grantee string, action string, object_name string, column_name string, state string")
    roles, given = mine_roles(entries, entries.selectExpr("grantee as user_name"))
    assert roles.count() == 6 and {r.members for r in roles.collect()} == {4}
    assert roles.select("candidate_role").distinct().count() == 3 and given.count() == 12


def test_quarantine_holds_what_ingest_leaves_out(spark, d):
    from veilwork.plans.releases import ingest_employees
    from veilwork.sources.tables import last_output

    kept = ingest_employees(spark, d)
    bad = last_output(spark, "ingest_employees", "quarantine")
    assert bad.count() > 0 and last_output(spark, "ingest_employees", "employees").count() == kept.count()
    stored = table(spark, d, "employees")
    assert bad.select(*stored.columns).subtract(stored).isEmpty()


def test_noise_is_secret_by_default_and_repeats(spark, d):
    from veilwork.plans.releases import noisy_department_salaries

    spark.conf.unset("veilwork.noise.secret")
    first = sorted(noisy_department_salaries(spark, d).collect(), key=str)
    assert first == sorted(noisy_department_salaries(spark, d).collect(), key=str)
    spark.conf.unset("veilwork.noise.secret")
    assert first != sorted(noisy_department_salaries(spark, d).collect(), key=str)
