"""Find license and copyright notices in documents."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilwork.llm.text import bind, words

#: Phrases that mark a document wherever their words stand together, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices searched for by word overlap: label and wording.
NOTICES = {
    "apache": "licensed under the apache license version 2 0",
    "apache-terms": "you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc": "this work is licensed under a creative commons license",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license",
    "gpl-work": "this work is licensed under the gnu general public license version",
    "mit": "released under the mit license",
    "mit-terms": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}

#: Share of a notice's distinct words that must stand together.
CONTAINMENT = 0.8
#: Words among which they must stand, as a multiple of the notice's own words; leaves room for names, years and comment signs.
ROOM = 2


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def word_order(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` from the rarest word in ``docs`` to the most frequent, ties by code point.

    Only counts of these words reach the driver, one row each.
    """
    found = docs.select(F.explode(F.array_intersect(words(F.col("text")), _strings(vocabulary))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with the license notices found in each text.

    Adds ``n_words``; ``base_starts``, the places (words from 0) where one of
    PHRASES stands; ``base_labels`` and ``labels``, distinct and sorted; and
    ``score``: 1 where a phrase stands, else the best containment of a notice.

    A notice is found where a window of ROOM times its length holds at least
    ``containment`` of its distinct words, however the text is broken into lines.
    This is an exact set-similarity join of all windows with all notices. Words
    are ordered from the rarest in the corpus: a window that holds enough of a
    notice must share one of the notice's rarest words (prefix filter), so only
    windows around these are looked at, in texts of enough words (length filter)
    and where enough of the notice stands around the shared word (positional
    filter). Only what passes is counted.

    NULL texts have no words and no notices. Rows are judged one by one, so
    repeated rows get equal results. Same-named columns of ``docs`` are replaced.
    """
    added = ("n_words", "base_starts", "base_labels", "labels", "score")
    sets = {label: set(text.split()) for label, text in notices.items()}
    order = word_order(docs, sorted(set().union(*sets.values())))
    need = {label: math.ceil(containment * len(s) - 1e-9) for label, s in sets.items()}
    ranked = {label: [w for w in order if w in s] for label, s in sets.items()}
    prefix = {label: r[: len(r) - need[label] + 1] for label, r in ranked.items()}
    first_words = [w for w in order if any(w in p for p in prefix.values())]

    text = F.coalesce(F.col("text"), F.lit(""))
    out = docs.drop(*added).withColumn("_words", words(text))
    out = out.withColumn("_line", F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" ")))

    def starts(phrase: str) -> Column:
        parts = phrase.split()
        here = lambda i: reduce(lambda a, b: a & b, [F.get("_words", i + k) == w for k, w in enumerate(parts)])
        places = F.filter(F.sequence(F.lit(0), F.size("_words") - len(parts)), here)
        return F.when(F.contains("_line", F.lit(f" {phrase} ")), places).otherwise(F.array().cast("array<int>"))

    def overlap(label: str) -> Column:
        """Greatest share of the notice's words in one window, or 0 below ``containment``."""
        goal, width = _strings(ranked[label]), ROOM * len(notices[label].split())
        held = lambda start, length: F.size(F.array_intersect(F.slice("_words", start + 1, F.lit(length)), goal))
        first = lambda place: F.greatest(place - width + 1, F.lit(0))
        rare = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(prefix[label]), i)), lambda i: i.isNotNull())
        close = F.filter(rare, lambda i: held(first(i), 2 * width - 1) >= need[label])
        starts = F.array_distinct(F.flatten(F.transform(close, lambda i: F.sequence(first(i), i))))
        most = F.array_max(F.transform(starts, lambda i: held(i, width)))
        possible = (F.size("_words") >= need[label]) & F.arrays_overlap("_words", _strings(prefix[label]))
        share = bind(most, lambda n: F.when(n >= need[label], n / F.lit(float(len(ranked[label])))))
        return F.coalesce(F.when(possible, share), F.lit(0.0))

    out = out.withColumns({f"_p{i}": starts(p) for i, p in enumerate(PHRASES)})
    out = out.withColumn("_shares", F.when(F.arrays_overlap("_words", _strings(first_words)),
                                           F.array(*[overlap(x) for x in notices])))
    held = F.filter(F.transform(F.arrays_zip(_strings(list(notices)).alias("label"), F.col("_shares").alias("share")),
                                lambda x: F.when(x["share"] > 0, x["label"])), lambda x: x.isNotNull())
    base = F.filter(F.array(*[F.when(F.size(f"_p{i}") > 0, F.lit(label)) for i, label in enumerate(PHRASES.values())]),
                    lambda x: x.isNotNull())
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "base_starts": F.sort_array(F.flatten(F.array(*[f"_p{i}" for i in range(len(PHRASES))]))),
        "base_labels": F.sort_array(F.array_distinct(base)),
        "labels": F.sort_array(F.array_union(base, F.coalesce(held, F.array().cast("array<string>")))),
        "score": F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(F.array_max("_shares"), F.lit(0.0))),
    })
    return out.select(*[c for c in docs.columns if c not in added], *added)
