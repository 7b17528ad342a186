"""Remove runs of lines that already stand elsewhere in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilwork.llm.text import KEY, bind, growing, stored, with_key


def said_lines(text: Column) -> Column:
    """The lines of ``text`` that are not blank: number from 0, 64-bit name, characters without outer blanks."""
    every = F.transform(F.split(text, "\n"), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(x).alias("name"), F.length(F.trim(x, F.lit(" \t\r\f\v"))).alias("chars")))
    return F.filter(every, lambda x: x["chars"] > 0)


def _doubled(lines: Column, rounds: int) -> Column:
    """Names and characters of the runs of 1, 2, 4, ... lines from each place; NULL characters where lines are lacking.

    Prefix doubling: the name of 2n lines comes from the names of the n lines here
    and of the n lines after them. Names are hashes of content, so every executor
    gives equal runs equal names and no round needs a shuffle.
    """
    single = F.transform(lines, lambda x: F.struct(x["name"].alias("name"), x["chars"].alias("chars")))

    def double(runs: Column, size: Column) -> Column:
        twice = lambda a, b: F.struct(F.xxhash64(a["name"], b["name"]).alias("name"), (a["chars"] + b["chars"]).alias("chars"))
        return bind(F.element_at(runs, -1), lambda last: F.concat(
            runs, F.array(F.zip_with(last, F.slice(last, size + 1, F.size(last)), twice))))

    return F.aggregate(F.array(*[F.lit(1 << i) for i in range(rounds - 1)]), F.array(single), double)


def shortest_runs(lines: Column, min_chars: int) -> Column:
    """From each of ``lines`` the shortest run with ``min_chars`` characters: its name and the lines it starts and ends with.

    The run is put together from doubled ones, the longest that are still too short first.
    """
    rounds = max(1, (min_chars - 1).bit_length())  # each line has a character, so no run has more than min_chars lines
    levels = F.array(*[F.struct(F.lit(i).alias("level"), F.lit(1 << i).alias("size")) for i in reversed(range(rounds))])

    def from_place(doubled: Column, place: Column) -> Column:
        def extend(run: Column, by: Column) -> Column:
            more = F.get(F.get(doubled, by["level"]), run["end"])
            longer = F.struct(F.xxhash64(run["name"], more["name"]).alias("name"), (run["end"] + by["size"]).alias("end"),
                              (run["missing"] - more["chars"]).alias("missing"))
            return F.when(more["chars"] < run["missing"], longer).otherwise(run)

        nothing = F.struct(F.lit(0).cast("long").alias("name"), place.alias("end"), F.lit(min_chars).alias("missing"))
        return F.aggregate(levels, nothing, extend, lambda run: bind(F.get(lines, run["end"]), lambda last: F.struct(
            F.xxhash64(run["name"], last["name"]).alias("run"), F.get(lines, place)["line"].alias("start"), last["line"].alias("end"))))

    runs = bind(_doubled(lines, rounds), lambda doubled: F.transform(lines, lambda x, place: from_place(doubled, place)))
    return F.filter(runs, lambda run: run["end"].isNotNull())


def long_pairs(lines: Column, min_chars: int) -> Column:
    """Runs of two lines that are both long enough to be runs of their own, named and placed as by ``shortest_runs``."""
    pairs = F.zip_with(lines, F.slice(lines, 2, F.size(lines)), lambda a, b: F.when(
        F.least(a["chars"], F.coalesce(b["chars"], F.lit(0))) >= min_chars,
        F.struct(F.xxhash64(a["name"], b["name"]).alias("run"), a["line"].alias("start"), b["line"].alias("end"))))
    return F.filter(pairs, lambda p: p.isNotNull())


def repeated_lines(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """Lines that belong to a later copy of a repeated run: ``_key, lines`` (line numbers from 0).

    A run counts if its lines hold ``min_chars`` characters together; blank lines
    hold none and don't tell runs apart. Suffixes of the line sequences that share
    such a run form one interval of the corpus's suffix array. In each interval the
    first suffix, by ``doc_id`` and place, is the original; the runs at the others
    are copies.

    It is enough to look at the shortest such run from each line on, and at the
    shortest one back from it: they cover every line of a longer run that repeats.
    Blank lines between two lines that are runs of their own take a run of both.
    """
    found = with_key(docs).select("doc_id", KEY, said_lines(F.col("text")).alias("_lines"))
    ways = F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("_lines").alias("lines")),
                             F.struct(F.lit(True).alias("back"), F.reverse("_lines").alias("lines")))).alias("way")
    every = F.concat(shortest_runs(F.col("way.lines"), min_chars), F.when(
        F.col("way.back"), F.array()).otherwise(long_pairs(F.col("way.lines"), min_chars)))
    runs = found.select("doc_id", KEY, ways).select("doc_id", KEY, "way.back", F.inline(every))
    runs = stored(runs.filter("not back or start > end").select(  # a single line is the same run both ways
        "run", "back", F.struct("doc_id", KEY, F.least("start", "end").alias("first")).alias("at"),
        F.greatest("start", "end").alias("last")), "line_runs")
    intervals = runs.groupBy("run", "back").agg(F.min("at").alias("original"), F.count("*").alias("copies")).filter("copies > 1")
    copies = runs.join(growing(intervals), ["run", "back"]).filter(F.col("at") > F.col("original"))
    return (copies.select(F.col(f"at.{KEY}").alias(KEY), F.explode(F.sequence("at.first", "last")).alias("line"))
            .groupBy(KEY).agg(F.collect_set("line").alias("lines")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """``docs`` without the later copies of repeated line runs; adds ``n_lines`` and ``n_dropped``.

    The first copy of every line stays, so no content is lost from the corpus but
    blank lines within copies. Short lines, such as braces, go only as part of a run
    with ``min_chars`` characters. A document made of copies alone keeps its row with
    an empty text. NULL texts stay NULL with 0 lines, and an empty table gives an
    empty one. Rows equal in ``doc_id`` and text count as one document: they are no
    copies of each other and lose the same lines. Columns of ``docs`` named like the
    added ones are replaced, others keep their values, but for names that begin with
    ``_``, which are reserved.
    """
    added = ("n_lines", "n_dropped")
    copies = stored(repeated_lines(docs, min_chars), "repeated_lines").withColumnRenamed("lines", "_dropped")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_dropped")
    marked = with_key(docs.drop(*added)).join(growing(copies), KEY, "left").withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)),
        "n_dropped": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")),
        "_lines": F.when(F.col("_dropped").isNotNull(), lines)})
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    return marked.withColumn("text", text).select(*[c for c in docs.columns if c not in added], *added)
