"""Mined roles give every user exactly their own grants, and are as few as promised."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from veilwork.operators.policy import current_permissions, mine_roles
from veilwork.sources.tables import read_table


def check(entries, users):
    names = {r["user_name"] for r in users.collect()}
    held, given, content, members = (defaultdict(set) for _ in range(4))
    for r in entries.where("state = 'GRANT'").collect():
        if r["grantee"] in names:
            held[r["grantee"]].add((r["action"], r["object_name"], r["column_name"]))
    roles, assignments = mine_roles(entries, users)
    for r in roles.collect():
        content[r["candidate_role"]].add((r["action"], r["object_name"], r["column_name"]))
        members[r["candidate_role"]].add(r["members"])
    for r in assignments.collect():
        given[r["user_name"]].add(r["candidate_role"])
    assert {u: set().union(*(content[x] for x in xs)) for u, xs in given.items()} == held
    assert all(n == {sum(role in xs for xs in given.values())} for role, n in members.items())
    assert len(content) <= min(len(set(map(frozenset, held.values()))), len(set().union(*held.values(), set())))
    return len(content)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_roles_reproduce_grants(spark, folder):
    d = os.path.join(data_root(), folder)
    assert check(current_permissions(read_table(spark, d, "perm_events").distinct()), read_table(spark, d, "logins"))


def test_either_way_can_be_the_smaller(spark):
    # Made-up grants: many users over two grants, then one set of users for each of two overlapping lists.
    schema = "grantee string, action string, object_name string, column_name string, state string"
    users = spark.createDataFrame([(x,) for x in "abcdab"], "user_name string")
    few = [("a", 1), ("b", 2), ("c", 1), ("c", 2), ("z", 5)]
    many = [("a", 1), ("a", 2), ("b", 2), ("b", 3), ("d", 2), ("d", 3)]
    for grants in (few, many):
        entries = spark.createDataFrame([(u, "SELECT", f"t{g}", None, "GRANT") for u, g in grants], schema)
        assert check(entries, users) == 2
    assert check(entries.where(F.lit(False)), users) == 0
