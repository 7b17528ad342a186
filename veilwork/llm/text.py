"""Shared pieces of the text operators: words, row keys and stored intermediate tables."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilwork.sources.tables import output_dir, write_table

#: Everything but digits, a-z and characters beyond ASCII separates words (after lower-casing A-Z).
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"
#: Column added by with_key().
KEY = "_key"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it, also inside lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for NULL."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_GAP), "")


def count_blank_separated(text: Column) -> Column:
    """How many runs of characters other than ASCII white space ``text`` has; 0 for NULL."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")).cast("long")


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a 64-bit key of ``doc_id`` and ``text``.

    Rows equal in both share their key, so they get the same decision; rows
    without a ``doc_id`` still have a key.
    """
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage with files that outlive any executor, and gives the
    planner the table's real size, by which it picks broadcast joins.
    """
    return write_table(df, output_dir(df.sparkSession, f"llm_{name}"), compression=compression)


def growing(df: DataFrame) -> DataFrame:
    """``df`` marked as growing with the corpus: joins with it shuffle at every size instead of broadcasting it."""
    return df.hint("merge")
