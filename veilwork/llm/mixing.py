"""Mix the sources of a corpus to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilwork.llm.text import count_blank_separated, stored

#: Keys are cut into slices of about this many documents. Only one slice of each source is ever sorted.
SLICE_ROWS = 10_000
#: Slices are even, up to a factor of these scales' number, for documents whose weight is one over a scale.
_SCALES = (1, 4)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has one row per source. Sources in code point order, NULL last,
    get ``weights`` in turn and split ``share`` times the corpus. A source gives
    at most ``max_epochs`` times its size; what it cannot give goes to the
    others by weight. Sources sorted by size over weight fill up in that order,
    so the level at which the others stop is a running sum, not a loop.
    The windows hold one row per source, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("_fill", "_place")
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("_place", F.row_number().over(by_name))
              .withColumn("_weight", F.element_at(turn, ((F.col("_place") - 1) % len(weights) + 1).cast("int")))
              .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("_fill", F.col("_cap") / F.col("_weight")))
    left = (F.lit(float(share)) * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("_cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    level = left / F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("_level", F.when(F.col("_fill") > level, level))
    stop = F.max("_level").over(everything)
    return levels.select("source", "source_size",
                         F.least("_cap", F.coalesce(stop * F.col("_weight"), F.col("_cap"))).alias("target"))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words of ``text``) and ``weight``.

    The weight is 1 for ordinary prose and 0.25 where the mean word length is
    outside 3 to 10 characters, as in tables, link lists and markup.
    """
    sized = docs.withColumn("size", count_blank_separated(F.col("text")))
    mean = F.try_divide(F.length("text"), F.col("size")) - 1
    return sized.withColumn("weight", F.when(mean.between(3, 10), 1.0).otherwise(0.25))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_epochs: int = 2, seed: int = 17) -> DataFrame:
    """``docs`` with what a mix of about ``share`` times the corpus takes of each document.

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``weight``, as from
    measured(), and any other columns. Adds ``source_size``, ``target``,
    ``epochs`` (whole passes over the source) and ``taken`` (words taken,
    repeats counted). Whole passes come first; the rest of a source's target is
    drawn without replacement: each document gets the key ``-ln(u) / weight``,
    with ``u`` drawn from its id, and documents are taken by ascending key until
    the target is met. The last one is cut, so each source gives its target
    exactly.

    Keys are sliced. Sums over slices show the one slice per source where the
    target is met; slices below are taken whole, and only that slice is sorted.
    A source with most of the corpus therefore costs no more than many small ones.

    Documents of size 0 give nothing. A NULL weight counts as 1. NULL sources
    form one source. Repeated rows are drawn like different documents.
    Same-named columns of ``docs`` are replaced.
    """
    added = ("source_size", "target", "epochs", "taken")
    u = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
    keyed = docs.drop(*added).withColumn("_draw", -F.log(u) / F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(1e-6)))
    keyed = stored(keyed, "mix_keys")
    count = keyed.count() // SLICE_ROWS + 1
    passed = sum(1 - F.exp(-F.col("_draw") / scale) for scale in _SCALES) / len(_SCALES)  # rises with the key, from 0 to 1
    keyed = keyed.withColumn("_slice", F.least(F.floor(passed * count), F.lit(count - 1)))

    slices = stored(keyed.groupBy("source", "_slice").agg(F.sum("size").alias("_words")), "mix_slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")),
                             weights, share, max_epochs)
    targets = (targets.withColumn("_budget", F.round("target").cast("long"))
               .withColumn("epochs", F.when(F.col("source_size") > 0,
                                            F.floor(F.col("_budget") / F.col("source_size"))).otherwise(0))
               .withColumn("_rest", F.col("_budget") - F.col("epochs") * F.col("source_size")))
    upto = Window.partitionBy("source").orderBy("_slice")
    ends = slices.withColumn("_end", F.sum("_words").over(upto)).select(
        F.col("source").alias("_of"), F.col("_slice").alias("_cut"), "_end", (F.col("_end") - F.col("_words")).alias("_start"))
    cut = (F.col("source").eqNullSafe(F.col("_of")) & (F.col("_start") < F.col("_rest")) & (F.col("_rest") <= F.col("_end")))
    plan = stored(targets.join(ends, cut, "left")
                  .select(F.col("source").alias("_source"), "source_size", "target", "epochs", "_cut",
                          (F.col("_rest") - F.col("_start")).alias("_left")), "mix_plan")

    planned = keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    met = F.col("_slice") == F.col("_cut")
    before = F.sum("size").over(Window.partitionBy("_source").orderBy("_draw", "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, -1))
    sorted_slice = planned.filter(met).withColumn("_extra", F.greatest(
        F.lit(0), F.least(F.col("size"), F.col("_left") - F.coalesce(before, F.lit(0)))))
    others = planned.filter(~F.coalesce(met, F.lit(False))).withColumn(
        "_extra", F.when(F.col("_slice") < F.col("_cut"), F.col("size")).otherwise(0))
    taken = F.col("epochs") * F.col("size") + F.col("_extra")
    return (others.unionByName(sorted_slice).withColumn("taken", taken.cast("long"))
            .select(*[c for c in docs.columns if c not in added], *added))
