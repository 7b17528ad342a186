"""Document fingerprints by winnowing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from veilwork.llm.text import bind

#: What is compared: words; longer ones in pieces of 24 characters, so that a text without blanks has marks too.
PIECE = r"\S{1,24}"
#: Pieces of a gram, and grams of a window. Texts that share GRAM + WINDOW - 1 pieces in a row always have a mark in
#: common; what is shorter than GRAM pieces never gives one.
GRAM, WINDOW = 3, 4


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The marks of ``text``: an array of longs.

    Every run of ``gram`` pieces is hashed, and of each ``window`` grams in a row
    the one with the least hash is kept, the rightmost if several are equal. A
    mark holds the 32-bit hash in its upper half and the gram's place, counted
    down, in its lower half, so one comparison orders by hash and then from the
    right.

    A text of fewer pieces than a gram has one mark; a NULL, empty or blank text
    has none. Equal texts have equal fingerprints.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))

    def starts(values: Column, length: int) -> Column:
        return F.sequence(F.lit(1), F.greatest(F.size(values) - length + 1, F.lit(1)))

    def grams(p: Column) -> Column:
        return F.transform(starts(p, gram), lambda i: F.shiftleft(
            F.hash(*[F.get(p, i + k) for k in range(-1, gram - 1)]).cast("long"), 32) + (F.lit(2**32 - 1) - i))

    def minima(g: Column) -> Column:
        return F.array_distinct(F.transform(starts(g, window), lambda i: F.array_min(F.slice(g, i, window))))

    return bind(pieces, lambda p: F.when(F.size(p) > 0, bind(grams(p), minima)).otherwise(
        F.array().cast("array<bigint>")))


def hashes(marks: Column) -> Column:
    """The distinct hashes of a fingerprint, without places."""
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, 32)))


def places(marks: Column) -> Column:
    """The piece, counted from 0, at which each mark's gram starts."""
    return F.transform(marks, lambda m: F.lit(2**32 - 2) - m.bitwiseAND(F.lit(2**32 - 1)))


def likeness(a: Column, b: Column) -> Column:
    """Share of hashes that two fingerprints have in common, from 0 to 1; 1 for two empty ones."""
    common, every = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(common / every)
