"""Salaries that follow from chains of aggregate queries.

Two cohorts that differ by one person reveal this person's value. Once it is
known, it can be subtracted from every other cohort, which may leave further
pairs that differ by one. The cascade removes known people round by round.

Cohorts are compared by their size and two 64-bit checksums of their members.
Checksums combine by XOR, so one aggregation gives those of all cohorts, and a
cohort without one member is a look-up instead of a comparison with others.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilwork.plans.fixpoint import materialize

SET = ["n", "h0", "h1"]


def _cohort_sets(members: DataFrame) -> DataFrame:
    """Size and checksums of each cohort, for each rule."""
    return members.groupBy("rule", "cohort").agg(
        F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("person", F.lit(i))).alias(f"h{i}") for i in (0, 1)])


def _one_of_each(members: DataFrame) -> DataFrame:
    """``members`` of one cohort for each distinct set."""
    kept = _cohort_sets(members).groupBy("rule", *SET).agg(F.min("cohort").alias("cohort")).select("rule", "cohort")
    return members.join(kept, ["rule", "cohort"], "left_semi")


def disclosure_cascade(members: DataFrame, k: int, key: str = "emp_id", query_key: str = "query_id") -> DataFrame:
    """(``key``, round, k_round): who becomes known in which round.

    ``members`` holds distinct (query, person) rows. In each round, a person
    becomes known who is the only one left in a cohort, or the only difference
    between a cohort and a smaller one. ``k_round`` is the round if only cohorts
    of ``k`` or more people had been answered, NULL if the person stays unknown
    then. Repeated cohorts are looked at once.
    """
    named = members.select(F.col(query_key).alias("cohort"), F.col(key).alias("person"))
    large = named.groupBy("cohort").agg(F.count("*").alias("n")).where(F.col("n") >= k).select("cohort")
    left = named.withColumn("rule", F.lit("any")).unionByName(
        named.join(large, "cohort", "left_semi").withColumn("rule", F.lit("k")))
    left = materialize(_one_of_each(left))
    found = []
    for number in count(1):
        sets = _cohort_sets(left)
        known_sets = sets.select("rule", *SET).unionByName(
            sets.select("rule").distinct().select("rule", *[F.lit(0).cast("long").alias(c) for c in SET]))
        without = left.join(sets, ["rule", "cohort"]).select(
            "rule", "person", (F.col("n") - 1).alias("n"),
            *[F.col(f"h{i}").bitwiseXOR(F.xxhash64("person", F.lit(i))).alias(f"h{i}") for i in (0, 1)])
        new = materialize(without.join(known_sets, ["rule", *SET], "left_semi").select("rule", "person").distinct())
        if new.isEmpty():
            break
        found.append(new.withColumn("round", F.lit(number)))
        left = materialize(_one_of_each(left.join(new, ["rule", "person"], "left_anti")))
    rounds = reduce(DataFrame.unionByName, found, new.withColumn("round", F.lit(0)))
    of = lambda rule: F.min(F.when(F.col("rule") == rule, F.col("round")))
    return rounds.groupBy(F.col("person").alias(key)).agg(of("any").alias("round"), of("k").alias("k_round"))
