"""What two successive releases of the same averages reveal about one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilwork.operators.disclosure import DEFAULT_K, null_safe_join


def successive_release_audit(states: DataFrame, group: str, value: str, k: int = DEFAULT_K) -> DataFrame:
    """``month, <group>, emp_id, change, revealed``: people whose value follows from two monthly releases.

    ``states`` holds each person's ``group``, ``value`` and whether they were
    ``present``, at the start (``month`` NULL) and after each month that changed
    them. A release shows a group's average and size if it has at least ``k``
    people. If one person alone altered a group within a month, and the releases
    before and after it both show the group, then the difference of the two
    totals is that person's value (``JOINED``, ``LEFT``) or its change
    (``CHANGED``). NULL is a group of its own.

    Group sizes are carried forward from the months' own differences, so no
    release is computed as a whole, and a large group is only ever counted.
    """
    timeline = Window.partitionBy("emp_id").orderBy(F.col("month").asc_nulls_first())
    now = F.when(F.col("present"), F.struct(F.col(group).alias("g"), F.col(value).alias("v")))
    steps = states.select("emp_id", "month", now.alias("new")).withColumn("old", F.lag("new").over(timeline))
    stayed = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old.g").eqNullSafe(F.col("new.g"))

    def event(when, side, change, revealed, step):
        return F.when(when, F.struct(F.col(f"{side}.g").alias(group), F.lit(change).alias("change"),
                                     revealed.alias("revealed"), F.lit(step).alias("step")))

    events = F.array_compact(F.array(
        event(~stayed & F.col("old").isNotNull(), "old", "LEFT", F.col("old.v") - F.lit(0).cast("decimal(19,4)"), -1),
        event(~stayed & F.col("new").isNotNull(), "new", "JOINED", F.col("new.v") - F.lit(0).cast("decimal(19,4)"), 1),
        event(stayed & (F.col("old.v") != F.col("new.v")), "new", "CHANGED", F.col("new.v") - F.col("old.v"), 0)))
    altered = steps.where("month is not null").select("emp_id", "month", F.inline(events))

    months = altered.groupBy("month", group).agg(
        F.count("*").alias("n_altered"), F.sum("step").alias("step"), F.min(F.struct("emp_id", "change", "revealed")).alias("who"))
    first = states.where("month is null and present").groupBy(group).agg(F.count("*").alias("n_first"))
    running = Window.partitionBy(group).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sized = null_safe_join(months.withColumn("grown", F.sum("step").over(running)), first, [group], "left").withColumn(
        "after", F.coalesce("n_first", F.lit(0)) + F.col("grown"))
    return (sized.where((F.col("n_altered") == 1) & (F.col("after") >= k) & (F.col("after") - F.col("step") >= k))
            .select("month", group, "who.*"))
