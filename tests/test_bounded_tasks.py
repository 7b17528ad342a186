"""Tasks stay small and shuffles narrow, however many users share a role or employees a map."""

import pytest
from pyspark.sql import functions as F

from veilwork.operators import  periods
from veilwork.plans import access


@pytest.fixture
def large_tables(spark):
    """Tables count as too large to be sent to every task unless a query says so."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rights_of_a_shared_role_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(periods, "PART", 10, raising=False)
    held = spark.createDataFrame(
        [(f"u{i}", "SELECT", "t", None, "GRANT", 1, None) for i in range(100)],
        "user_name string, action string, object_name string, column_name string, state string, vf int, vt int")
    catalog = spark.createDataFrame([("t", "a"), ("t", "b"), ("v", "a")], "object_name string, column_name string")
    found = periods.privilege_periods(held, catalog)
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in tasks) == 200 and max(n for _, n in tasks) < 60


def test_a_popular_view_does_not_gather_its_reads(spark, large_tables):
    reads = spark.createDataFrame([(i, "u", 5, "v", "x") for i in range(3)],
                                  "request_id long, user_name string, requested_at int, view_name string, view_column string")
    lineage = spark.createDataFrame([("v", "x", "t", "a", "TABLE")],
                                    "view_name string, view_column string, base_object string, base_column string, base_kind string")
    held = spark.createDataFrame([("u", "SELECT", "t", "a", 6, None)],
                                 "user_name string, action string, object_name string, column_name string, valid_from int, valid_to int")
    found = periods.bypassing_reads(reads, lineage, held)
    assert plan(found).count("SortMergeJoin") == 1  # only the one with the periods of rights
    assert found.count() == 3


def test_attributes_are_found_within_the_requests(spark, large_tables):
    catalog = spark.createDataFrame([("t", "A"), ("t", None)], "object_name string, column_name string")
    asked = spark.createDataFrame([(1, "t", None), (2, "t", ["B"]), (3, "x", None)], "request_id long, object_name string, columns array<string>")
    found = access.with_attributes(asked, catalog)
    assert "SortMergeJoin" not in plan(found)
    assert {r["request_id"]: r["attrs"] for r in found.collect()} == {1: ["a"], 2: ["b"], 3: []}
