"""Fixpoints computed as repeated joins (closures), looped on the Spark driver.

Each round's result is checkpointed to the shared checkpoint folder, which
cuts the lineage so the plan does not grow with the number of rounds and a
lost executor recomputes one round, not the whole chain.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from veilwork.sources.tables import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` (eager), cutting its lineage.

    The rows are persisted first so that writing the checkpoint reads them
    back instead of recomputing the plan; the cache is released once the
    checkpoint files exist.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist(blocking=False)
    return out


def iterate(seed: DataFrame, step: Callable[[DataFrame, DataFrame, int], DataFrame]) -> DataFrame:
    """Semi-naive fixpoint: ``step(all_so_far, frontier, round)`` returns new rows only.

    Stops when a round adds nothing.  Each round's rows are cached and counted
    (one job), then checkpointed from the cache only when non-empty.
    Each step must add only rows that are new and come from a finite set, so the
    loop ends after the longest chain in the data.
    """
    total = materialize(seed)
    frontier = total
    for r in count(1):
        ensure_checkpoint_dir(seed.sparkSession)
        cached = step(total, frontier, r).persist(StorageLevel.MEMORY_AND_DISK)
        if cached.count() == 0:
            cached.unpersist(blocking=False)
            return total
        new = cached.checkpoint(eager=True)
        cached.unpersist(blocking=False)
        # A union of checkpointed pieces: the plan stays one scan per round.
        total = total.unionByName(new)
        frontier = new
