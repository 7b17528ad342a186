"""When users hold their rights, and what that says about reads and changes.

The intervals of all entries a user holds (own ones and those of reached
roles) are added up per right: each start and end is a step of one, and a running sum
tells when some entry grants the right and none denies it. Questions about a moment then become one
join with these periods instead of a policy evaluation per moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilwork.operators.policy import catalog_columns

RIGHT = ["user_name", "action", "object_name", "column_name"]
#: Entries, counted per column, that one task adds up. This bounds its memory.
PART = 200_000


def privilege_periods(held: DataFrame, object_columns: DataFrame) -> DataFrame:
    """(user_name, action, object_name, column_name, valid_from, valid_to): unbroken periods of each right.

    ``held`` comes from ``authorize.user_entries``. ``valid_to`` is NULL while
    the right is still held after all events. Periods of one right neither
    overlap nor touch. Rights exist on catalog columns only.
    """
    catalog = (catalog_columns(object_columns).groupBy("object_name")
               .agg(F.collect_list(F.struct("column_name")).alias("catalog"), F.count("*").alias("width")))
    held = held.join(F.broadcast(catalog), "object_name")
    rows = held.agg(F.sum(F.when(F.col("column_name").isNull(), F.col("width")).otherwise(1))).first()[0] or 0
    # Dealt before they are spread over columns: the parts stay small however many users share a role, and what
    # follows finds each right in one of them.
    dealt = held.repartition(1 + rows // PART, "user_name", "object_name")
    named = F.filter("catalog", lambda c: F.col("column_name").isNull() | (c["column_name"] == F.col("column_name")))
    step = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    steps = (dealt.select("user_name", "action", "object_name", "state", "vf", "vt", F.explode(named).alias("c"))
             .select("user_name", "action", "object_name", F.col("c.column_name").alias("column_name"), "state",
                     F.explode(F.array(step("vf", 1), step("vt", -1))).alias("s"))
             .where(F.col("s.at").isNotNull())
             .groupBy(*RIGHT, F.col("s.at").alias("valid_from"))
             .agg(*[F.sum(F.when(F.col("state") == s, F.col("s.by")).otherwise(0)).alias(s) for s in ("GRANT", "DENY")]))
    in_time = Window.partitionBy(*RIGHT).orderBy("valid_from")
    allowed = (F.sum("GRANT").over(in_time) > 0) & (F.sum("DENY").over(in_time) == 0)
    turns = (steps.select(*RIGHT, "valid_from", allowed.alias("allowed"))
             .withColumn("before", F.lag("allowed", 1, False).over(in_time))
             .where(F.col("allowed") != F.col("before")))
    return (turns.withColumn("valid_to", F.lead("valid_from").over(in_time)).where("allowed")
            .select(*RIGHT, "valid_from", "valid_to"))


def _holds(asked: DataFrame, periods: DataFrame, at: str) -> Column:
    """Join condition: the right in ``asked`` is held at the time in its column ``at``."""
    same = [asked[c] == periods[c] for c in RIGHT]
    held = (periods["valid_from"] <= asked[at]) & (periods["valid_to"].isNull() | (asked[at] < periods["valid_to"]))
    return same[0] & same[1] & same[2] & same[3] & held


def bypassing_reads(reads: DataFrame, lineage: DataFrame, periods: DataFrame) -> DataFrame:
    """Base columns that reads of views showed to users who could not read them directly at that time.

    ``reads`` has one row per view column read: request_id, user_name,
    requested_at, view_name, view_column. ``lineage`` comes from
    ``lineage.view_lineage_closure`` and is sent to every task: it grows with the
    schema, and a popular view would otherwise gather its reads in one task.
    """
    base = lineage.where(F.col("base_kind") == "TABLE").select(
        "view_name", "view_column", F.col("base_object").alias("object_name"), F.col("base_column").alias("column_name"))
    seen = (reads.join(F.broadcast(base), ["view_name", "view_column"])
            .select("request_id", "user_name", "view_name", "requested_at", F.lit("SELECT").alias("action"), "object_name",
                    "column_name").distinct())
    return (seen.join(periods, _holds(seen, periods, "requested_at"), "left_anti")
            .select("request_id", F.col("object_name").alias("source_object"), F.col("column_name").alias("source_column"),
                    "user_name", "view_name", "requested_at"))


def authorize_changes(changes: DataFrame, object_name: str, columns: list[str], periods: DataFrame) -> DataFrame:
    """``changes`` with ``accepted``: whether the author held the right to make each change when it was made.

    ``changes`` has update_id, op, changed_columns, changed_at and the author's
    user_name (NULL if unknown). INSERT and DELETE need their right on all
    ``columns`` of the object; UPDATE on the changed ones, or on all if none
    are named. A changed column that the object lacks refuses the change.
    """
    every = F.array(*[F.lit(c) for c in columns]).cast("array<string>")
    listed = (F.col("op") == "UPDATE") & (F.size("changed_columns") > 0)
    needed = F.when(listed, F.array_distinct("changed_columns")).otherwise(every)
    asked = changes.select("update_id", "user_name", "changed_at", F.col("op").alias("action"),
                           F.lit(object_name).alias("object_name"), F.size(needed).alias("needed"),
                           F.explode(needed).alias("column_name"))
    accepted = (asked.join(periods, _holds(asked, periods, "changed_at"), "left_semi")
                .groupBy("update_id").agg(F.count("*").alias("held"), F.first("needed").alias("needed"))
                .where("held = needed").select("update_id", F.lit(True).alias("accepted")))
    return changes.join(accepted, "update_id", "left").withColumn("accepted", F.coalesce("accepted", F.lit(False)))
