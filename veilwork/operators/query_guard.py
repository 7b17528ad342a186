"""Query restriction for aggregate queries (Dobkin, Jones and Lipton).

A query over a cohort of n people is refused when n is outside ``[k, N-k]``,
or when it nearly repeats an accepted earlier query: with an accepted query of
m people it shares at least ``min(n, m) - 1`` members.  Refused queries never
block later ones, so decisions depend on replay order.

Scale design:

* Queries over the same cohort are decided through the first of them: if it is
  accepted, it blocks the later ones; if an accepted query blocks it, that query
  blocks them too.  So a cohort submitted every day gives no pairs with itself.
* Candidate pairs come from an inverted index: if the smaller cohort S misses
  at most one member of the larger L, then at most one of any p members of S is
  not in L.  Each cohort probes the index with its rarest members only, so a
  popular member does not produce all pairs of its queries.  Large cohorts use
  more probes, as large cohorts that merely overlap would often pass with few.
* Overlaps of candidates are then counted exactly.
* Members are matched with the current population once; everything else
  works on the result.
* The order dependence is resolved in rounds: a query is decided once every
  conflicting query before its first accepted conflict is decided.  The
  earliest undecided query is always decidable, so every round makes progress,
  and typically a handful of rounds settle everything.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilwork.plans.fixpoint import materialize

#: One member in PROBE_SHARE looks a cohort up among the others, within these bounds.
PROBE_SHARE, MIN_PROBES, MAX_PROBES = 10, 3, 24


def _order() -> F.Column:
    return F.struct(F.col("submitted_at").alias("t"), F.col("query_id").alias("q"))


def _cohort_name(member: str) -> F.Column:
    """A 128-bit name of a group's distinct members, whatever their order."""
    return F.struct(*[F.bit_xor(F.xxhash64(member, F.lit(i))).alias(f"h{i}") for i in (0, 1)])


def cohort_members(aggregate_queries: DataFrame, people: DataFrame, key: str = "emp_id") -> DataFrame:
    """(query_id, emp_id, f): each query's distinct members in ``people``, and in how many queries each is listed."""
    listed = (aggregate_queries.select("query_id", F.explode(F.array_distinct("member_ids")).alias("emp_id"))
              .where(F.col("emp_id").isNotNull()))
    return (listed.join(people.select(F.col(key).alias("emp_id")), "emp_id", "left_semi")
            .select("query_id", "emp_id", F.count(F.lit(1)).over(Window.partitionBy("emp_id")).alias("f")))


def with_probes(members: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, emp_id, probe) for the members of ``queries``; ``probe`` marks the rarest of each query."""
    probes = F.least(F.greatest(F.col("n") / PROBE_SHARE, F.lit(MIN_PROBES)), F.lit(MAX_PROBES))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("f", "emp_id"))
    return members.join(queries.select("query_id", "n"), "query_id").select("query_id", "emp_id", (rank <= probes).alias("probe"))


def conflicts(members: DataFrame, queries: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """(query_id, prior_id, prior_ord) for size-valid pairs that nearly repeat each other.

    ``members``: see ``with_probes``.  ``queries``: query_id, n, ord.
    ``earlier`` holds other cohorts to compare them with, but not among each
    other: (query_id, emp_id, n, ord, probe).
    Only the later query of a pair gets a row, naming the earlier one.
    """
    sizes = queries.select("query_id", "n", "ord")
    cohorts = members.select("query_id", "emp_id", "probe")

    def meetings(small: DataFrame, big: DataFrame) -> DataFrame:
        return (small.where("probe").select(F.col("query_id").alias("small_id"), "emp_id")
                .join(big.select(F.col("query_id").alias("big_id"), "emp_id"), "emp_id").select("small_id", "big_id"))

    met = meetings(members, members)
    if earlier is not None:
        met = met.unionByName(meetings(members, earlier)).unionByName(meetings(earlier, members))
        sizes = sizes.unionByName(earlier.where("probe").select("query_id", "n", "ord").distinct())
        cohorts = cohorts.unionByName(earlier.select("query_id", "emp_id", "probe"))
    probes = cohorts.where("probe").groupBy(F.col("query_id").alias("small_id")).agg(F.count(F.lit(1)).alias("probes"))
    cand = materialize(
        met.where(F.col("small_id") != F.col("big_id")).groupBy("small_id", "big_id").agg(F.count(F.lit(1)).alias("hits"))
        .join(probes, "small_id").where(F.col("hits") >= F.col("probes") - 1)
        .join(sizes.select(F.col("query_id").alias("small_id"), F.col("n").alias("n_s")), "small_id")
        .join(sizes.select(F.col("query_id").alias("big_id"), F.col("n").alias("n_b")), "big_id")
        .where(F.col("n_s") <= F.col("n_b")).select("small_id", "big_id", "n_s"))
    sm = cohorts.select(F.col("query_id").alias("small_id"), "emp_id")
    bg = cohorts.select(F.col("query_id").alias("big_id"), "emp_id")
    shared = (cand.select("small_id", "big_id").join(sm, "small_id").join(bg, ["big_id", "emp_id"])
              .groupBy("small_id", "big_id").agg(F.count(F.lit(1)).alias("shared")))
    sides = [sizes.select(F.col("query_id").alias(side), F.struct("ord", "query_id").alias(name))
             for side, name in (("small_id", "a"), ("big_id", "b"))]
    # Cohorts of one size find each other twice, hence the distinct.
    return (cand.join(shared, ["small_id", "big_id"]).where(F.col("shared") >= F.col("n_s") - 1)
            .join(sides[0], "small_id").join(sides[1], "big_id").where(F.col("a.ord") != F.col("b.ord"))
            .select(F.greatest("a", "b").alias("later"), F.least("a", "b").alias("prior"))
            .select(F.col("later.query_id").alias("query_id"), F.col("prior.query_id").alias("prior_id"),
                    F.col("prior.ord").alias("prior_ord")).distinct())


def resolve(queries: DataFrame, conf: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """Replay decisions: (query_id, decision, blocking_query_id) for size-valid queries.

    ``decided`` may hold earlier, final decisions (query_id, decision) that the
    new queries are checked against.
    """
    pending = queries.select("query_id", "ord")
    state = (decided.select("query_id", "decision", F.lit(None).cast("bigint").alias("blocking_query_id"))
             if decided is not None else None)
    out = None
    while True:
        known = state if state is not None else pending.limit(0).select(
            "query_id", F.lit(None).cast("string").alias("decision"),
            F.lit(None).cast("bigint").alias("blocking_query_id"))
        und = pending.join(known.select("query_id"), "query_id", "left_anti")
        c = (conf.join(und.select("query_id"), "query_id", "left_semi")
             .join(known.select(F.col("query_id").alias("prior_id"), F.col("decision").alias("pd")),
                   "prior_id", "left"))
        agg = c.groupBy("query_id").agg(
            F.min(F.when(F.col("pd") == "ACCEPT", F.struct("prior_ord", "prior_id"))).alias("acc"),
            F.min(F.when(F.col("pd").isNull(), F.col("prior_ord"))).alias("und"))
        j = und.join(agg, "query_id", "left")
        ready = F.col("und").isNull() | (F.col("acc").isNotNull() & (F.col("acc.prior_ord") < F.col("und")))
        new = (j.where(ready)
               .select("query_id",
                       F.when(F.col("acc").isNotNull(), "REFUSE_OVERLAP").otherwise("ACCEPT")
                       .alias("decision"),
                       F.col("acc.prior_id").cast("bigint").alias("blocking_query_id")))
        new = materialize(new)
        # The earliest undecided query is always decidable, so an empty round
        # means nothing is left undecided.
        if new.isEmpty():
            break
        # A union of checkpointed pieces keeps each round's plan flat.
        state = new if state is None else state.unionByName(new)
        out = new if out is None else out.unionByName(new)
    if out is None:
        return pending.limit(0).select("query_id", F.lit(None).cast("string").alias("decision"),
                                       F.lit(None).cast("bigint").alias("blocking_query_id"))
    return out


def restrict_queries(aggregate_queries: DataFrame, people: DataFrame, k: int = 3,
                     key: str = "emp_id", accepted_before: DataFrame | None = None,
                     population: int | None = None) -> DataFrame:
    """(query_id, cohort_size, decision, blocking_query_id) for every query.

    ``people`` are the current population (its ``key`` column); cohorts are the
    distinct listed ids present in it.  ``accepted_before`` optionally holds the
    cohorts of earlier accepted queries to check against, see ``conflicts``.
    """
    decisions, compared = decisions_and_cohorts(aggregate_queries, people, k, key, accepted_before, population)
    compared.unpersist()
    return decisions


def decisions_and_cohorts(aggregate_queries: DataFrame, people: DataFrame, k: int = 3,
                          key: str = "emp_id", accepted_before: DataFrame | None = None,
                          population: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The result of ``restrict_queries``, and the cohorts that were compared (see ``with_probes``).

    All accepted cohorts are among the latter.  They are cached; the caller unpersists them.
    """
    n_pop = population if population is not None else people.count()
    q = aggregate_queries.select("query_id", _order().alias("ord"))
    merged = aggregate_queries.groupBy("query_id").agg(F.flatten(F.collect_list("member_ids")).alias("member_ids"))
    cohorts = cohort_members(merged, people, key).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = (q.select("query_id", "ord")
             .join(cohorts.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), _cohort_name("emp_id").alias("cohort")),
                   "query_id", "left")
             .withColumn("n", F.coalesce("n", F.lit(0))))
    sizes = materialize(sizes)
    valid = sizes.where((F.col("n") >= k) & (F.col("n") <= n_pop - k))
    firsts = materialize(valid.groupBy("cohort").agg(F.min("ord").alias("ord"), F.first("n").alias("n"))
                         .select("cohort", F.col("ord.q").alias("query_id"), "ord", "n"))
    ok = firsts.select("query_id", "ord", "n")
    compared = with_probes(cohorts, ok).persist(StorageLevel.MEMORY_AND_DISK)
    conf = materialize(conflicts(compared, ok, accepted_before))
    cohorts.unpersist()
    prior = None
    if accepted_before is not None:
        prior = (conf.select(F.col("prior_id").alias("query_id")).distinct().join(ok, "query_id", "left_anti")
                 .select("query_id", F.lit("ACCEPT").alias("decision")))
    dec = (firsts.join(resolve(ok, conf, prior), "query_id")
           .select("cohort", F.col("query_id").alias("first_id"), "decision", "blocking_query_id"))
    repeats = F.col("query_id") != F.col("first_id")
    return (sizes.join(dec, "cohort", "left")
            .select("query_id", F.col("n").cast("bigint").alias("cohort_size"),
                    F.when(repeats, "REFUSE_OVERLAP").otherwise(F.coalesce("decision", F.lit("REFUSE_SIZE")))
                    .alias("decision"),
                    F.when(repeats, F.coalesce("blocking_query_id", "first_id"))
                    .otherwise(F.col("blocking_query_id")).alias("blocking_query_id"))), compared
