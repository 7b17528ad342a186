"""Find benchmark passages in training documents with a positional inverted index."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilwork.llm.text import KEY, growing, stored, with_key, words

#: Words of an item that must stand together in a document.
WIDTH = 13
#: Words of a document among which a window's words count as near each other, as a multiple of the window's own.
SPREAD = 1.5


#: Stands for the end of a document in the index; its place is the number of words.
END = ""


def item_windows(items: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every run of ``width`` words of each item, shorter items whole: ``item_id, window, size, terms``.

    Words and windows are named by 64-bit hashes.
    """
    said = items.select("item_id", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("_words"))
    said = said.filter(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - width + 1, F.lit(1)))
    return (said.select("item_id", "_words", F.explode(starts).alias("_start"))
            .select("item_id", F.slice("_words", F.col("_start"), width).alias("terms"))
            .select("item_id", F.xxhash64("terms").alias("window"), F.size("terms").alias("size"), "terms").distinct())


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Positional postings ``term, _key, pos`` of the words named in ``terms``; positions count words from 0.

    Each document also has a posting of END, whose position is its number of words.
    """
    said = F.concat(words(F.col("text")), F.array(F.lit(END)))
    said = with_key(docs).select(KEY, F.posexplode(said).alias("pos", "_word"))
    wanted = terms.unionByName(terms.sparkSession.range(1).select(F.xxhash64(F.lit(END)).alias("term"))).distinct()
    return said.select(F.xxhash64("_word").alias("term"), KEY, "pos").join(wanted, "term")


def document_lengths(index: DataFrame) -> DataFrame:
    """``_key, n_words`` of every document."""
    return index.filter(F.col("term") == F.xxhash64(F.lit(END))).select(KEY, F.col("pos").cast("long").alias("n_words")).distinct()


def exact_matches(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the words of each window stand together: ``window, size, _key, start``.

    Each posting of a window's word implies a start of the window; lists are
    intersected at equal starts. The two rarest words go first: their lists are
    short, and what they have in common is nearly always a match, so the long
    lists of frequent words are read only for the few documents still in question.
    """
    counts = stored(index.groupBy("term").count(), "term_counts")
    placed = windows.select("window", "size", F.posexplode("terms").alias("offset", "term")).distinct()
    rarest = Window.partitionBy("window").orderBy("count", "offset")
    ranked = placed.join(counts, "term").withColumn("rank", F.row_number().over(rarest))
    known = F.count("*").over(Window.partitionBy("window"))  # a word that no document has rules its window out
    ranked = stored(ranked.withColumn("_known", known).filter(F.col("_known") == F.col("size"))
                    .select("window", "size", "offset", "term", "rank"), "window_terms")

    def intersect(postings: DataFrame, terms: DataFrame, goal) -> DataFrame:
        start = (F.col("pos") - F.col("offset")).alias("start")
        placed_at = postings.join(terms, "term").select("window", "size", KEY, start, "offset").filter("start >= 0")
        seen = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("offset")))  # repeated rows of a document count once
        return (placed_at.groupBy("window", "size", KEY, "start").agg(F.bit_count(seen).alias("_n"))
                .filter(F.col("_n") == goal).drop("_n"))

    found = stored(intersect(index, ranked.filter("rank <= 2"), F.least("size", F.lit(2))), "window_candidates")
    near = index.join(growing(found.select(KEY).distinct()), KEY, "left_semi")
    expected = (found.filter("size > 2").join(ranked.filter("rank > 2").drop("size", "rank"), "window")
                .withColumn("pos", F.col("start") + F.col("offset")))
    whole = (expected.join(near, ["term", KEY, "pos"], "left_semi").groupBy("window", "size", KEY, "start").count()
             .filter("count = size - 2").drop("count"))
    return whole.unionByName(found.filter("size <= 2"))


def near_matches(index: DataFrame, windows: DataFrame, width: int = WIDTH) -> DataFrame:
    """Documents that hold the words of an item's window near each other, in any order: ``_key, item_id``.

    They stand within SPREAD times the window's size. One word of a window of
    ``width`` words may be missing, so a passage is also found with a word
    changed or added in each window; shorter items need all their words. Exact
    matches are near matches too.

    A match holds two of the window's three rarest words (of the two rarest, if
    none may be missing). Blocks of a document that hold two such words of an
    item are looked at in full. Blocks overlap by half, so each match lies in one.
    """
    missing, reach = F.floor(F.col("size") / width).cast("int"), math.ceil(SPREAD * width)
    windows = windows.filter("item_id is not null").withColumn("_need", F.size(F.array_distinct("terms")) - missing)
    windows = windows.withColumn("_need", F.greatest("_need", F.lit(1)))
    counts = index.groupBy("term").count()
    rarest = Window.partitionBy("item_id", "window").orderBy("count", "term")
    # A word that no document has comes first: it is the one that may be missing.
    terms = (windows.select("item_id", "window", "size", "_need", F.explode(F.array_distinct("terms")).alias("term"))
             .join(counts, "term", "left").fillna(0, ["count"]).withColumn("_rank", F.row_number().over(rarest)))
    seeds = stored(terms.filter(F.col("_rank") <= missing + 2).groupBy("item_id", "term")
                   .agg(F.max(F.col("_need") < 2).alias("_alone")), "near_terms")

    block = F.floor(F.col("pos") / reach)
    blocks = (index.join(seeds, "term").withColumn("block", F.explode(F.array(block - 1, block)))
              .groupBy("item_id", KEY, "block")
              .agg(F.min("term").alias("_a"), F.max("term").alias("_b"), F.max("_alone").alias("_alone"))
              .filter("_alone or _a < _b").select("item_id", KEY, "block"))
    blocks = stored(blocks, "near_blocks")
    halves = blocks.withColumn("half", F.explode(F.array(F.col("block"), F.col("block") + 1)))
    held = index.withColumn("half", block).join(growing(halves), [KEY, "half"]).select("item_id", KEY, "block", "term", "pos")
    wanted = stored(terms.select("item_id", "window", "size", "_need", "term"), "near_windows")
    placed = (held.join(wanted, ["item_id", "term"]).groupBy("item_id", "window", "size", "_need", KEY, "block")
              .agg(F.collect_set(F.struct("pos", "term")).alias("_at")).filter(F.size("_at") >= F.col("size") - missing))

    def together(first: Column) -> Column:
        near = F.filter("_at", lambda x: (x["pos"] >= first["pos"]) & (x["pos"] < first["pos"] + F.ceil(F.col("size") * SPREAD)))
        return ((F.size(near) >= F.col("size") - missing)
                & (F.size(F.array_distinct(F.transform(near, lambda x: x["term"]))) >= F.col("_need")))

    return placed.filter(F.exists("_at", together)).select(KEY, "item_id").distinct()


def find_contamination(docs: DataFrame, items: DataFrame, width: int = WIDTH, one_in: int = 20, near: bool = True) -> DataFrame:
    """Benchmark passages in each document: ``_key, n_words, n_hit, items, contaminated, near_items``.

    ``n_hit`` counts the document's words that lie inside a passage and ``items``
    lists the benchmark items it comes from. A document is contaminated if at
    least one word in ``one_in`` lies inside a passage. ``near_items`` lists the
    items of near_matches(), which do not count for the other columns; without
    ``near`` it is left out, and so is the search for them. The key is that of
    with_key(). NULL and empty texts, on either side, match nothing; repeated rows
    share one result; items without an id count for ``n_hit`` only.
    ``width`` is at most 63.
    """
    windows = stored(item_windows(items, width), "windows")
    terms = stored(windows.select(F.explode("terms").alias("term")).distinct(), "terms")
    index = stored(build_index(docs, terms), "postings")
    found = stored(exact_matches(index, windows.drop("item_id").distinct()), "matches")
    covered = F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1))
    hits = found.select(KEY, covered.alias("_word")).distinct().groupBy(KEY).agg(F.count("*").alias("n_hit"))
    named = (found.select("window", KEY).distinct().join(windows.select("window", "item_id"), "window")
             .groupBy(KEY).agg(F.collect_set("item_id").alias("items")))
    told = document_lengths(index).join(growing(stored(hits.join(named, KEY), "hits")), KEY, "left").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", F.array().cast("array<bigint>"))})
    told = told.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
    if not near:
        return told
    others = near_matches(index, windows, width).groupBy(KEY).agg(F.collect_set("item_id").alias("near_items"))
    return told.join(growing(stored(others, "near_items")), KEY, "left").withColumn(
        "near_items", F.coalesce("near_items", F.array().cast("array<bigint>")))


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = WIDTH, one_in: int = 20) -> DataFrame:
    """``docs`` without the contaminated documents of find_contamination()."""
    found = find_contamination(docs, items, width, one_in, near=False).filter("contaminated").select(KEY)
    return with_key(docs).join(growing(stored(found, "contaminated")), KEY, "left_anti").select(*docs.columns)
