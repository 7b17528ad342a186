"""Generic table changes and constraint checks as DataFrame transformations.

Parquet has no row-level updates, so every change yields a new DataFrame (a
new snapshot when written).  Constraints that a database would enforce become
operators that return the violating keys or counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append_rows(df: DataFrame, new: DataFrame) -> DataFrame:
    """Insert rows, matching columns by name; missing columns read NULL."""
    return df.unionByName(new.select(*[c for c in new.columns if c in df.columns]),
                          allowMissingColumns=True)


def insert_select(df: DataFrame, source: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Insert a query's result, filling omitted columns from per-row default expressions."""
    filled = source.withColumns({c: e for c, e in defaults.items() if c not in source.columns})
    return append_rows(df, filled)


def add_columns(df: DataFrame, fields: Sequence[tuple[str, str | T.DataType]]) -> DataFrame:
    """Add nullable columns after the existing ones; existing rows read NULL."""
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in fields})


def update_rows(df: DataFrame, changes: DataFrame, key: Sequence[str],
                set_flags: Mapping[str, str] | None = None) -> DataFrame:
    """Overwrite columns of the rows matched by ``key``; other rows are unchanged.

    ``changes`` holds at most one row per key with new values.  By default every
    non-key column of ``changes`` is set, NULL included (this is not a
    ``coalesce``).  ``set_flags`` maps a column to a boolean column of
    ``changes`` that says whether that column is set for the row.
    """
    key = list(key)
    value_cols = [c for c in changes.columns if c in df.columns and c not in key]
    if set_flags:
        value_cols = [c for c in value_cols if c in set_flags]
    flags = dict(set_flags or {})
    ch = changes.select(
        *key,
        *[F.col(c).alias(f"__new_{c}") for c in value_cols],
        *[F.col(flags[c]).alias(f"__set_{c}") for c in value_cols if c in flags],
        F.lit(True).alias("__matched"))
    joined = df.join(ch, on=key, how="left")
    out = []
    for c in df.columns:
        if c in value_cols:
            cond = F.col("__matched").isNotNull()
            if c in flags:
                cond = cond & F.coalesce(F.col(f"__set_{c}"), F.lit(False))
            out.append(F.when(cond, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Remove the rows where ``cond`` is true; NULL keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, with ``row_count`` and ``distinct_rows``.

    NULL key parts group together (a NULL key is reported once).
    ``distinct_rows`` counts distinct full rows, NULLs comparing equal, so 1
    means only exact repeats and more means conflicting versions.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    # Exact repeats collapse first (partial aggregation per key and row), so the
    # per-key aggregate handles at most one row per version.
    per_row = df.groupBy(*key, *others).agg(F.count(F.lit(1)).alias("__n"))
    return (per_row.groupBy(*key)
            .agg(F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("row_count") > 1))


def check_columns(df: DataFrame, not_null: Sequence[str],
                  max_len: Mapping[str, int]) -> DataFrame:
    """One row per rule: NOT NULL and maximum-length violation counts.

    Lengths are in Unicode characters as stored; NULL never breaks a length rule.
    Rules without violations still get a row with 0.
    """
    aggs = []
    labels = []
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}|not_null"))
        labels.append((c, "not_null"))
    for c, n in max_len.items():
        aggs.append(F.count_if(F.coalesce(F.length(c) > n, F.lit(False))).alias(f"{c}|max_length"))
        labels.append((c, "max_length"))
    wide = df.agg(*aggs)
    long = wide.unpivot([], [f"{c}|{r}" for c, r in labels], "rule_key", "violations")
    return long.select(
        F.split("rule_key", r"\|").getItem(0).alias("column_name"),
        F.split("rule_key", r"\|").getItem(1).alias("rule"),
        F.col("violations").cast("bigint").alias("violations"))


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Name (or replace) a query as a session view and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_view(spark: SparkSession, name: str) -> bool:
    """Drop a session view; dropping a missing view is a no-op returning False."""
    return bool(spark.catalog.dropTempView(name))


def top_n(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """First ``n`` rows under a total order (a top-k report, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)
