"""Applying privileges to reads and writes.

These are data-side checks for pipelines that publish or load tables on a
principal's behalf; they are not a security boundary (anyone holding the
SparkSession can read the files).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def permitted_columns(privs: DataFrame, principal: str, object_name: str,
                      action: str = "SELECT") -> list[str]:
    """The catalog columns of one object that one principal holds ``action`` on.

    Collects at most the object's catalog columns (a schema-sized list).
    """
    rows = (privs.where((F.col("principal") == principal) & (F.col("action") == action)
                        & (F.col("object_name") == object_name) & F.col("column_name").isNotNull())
            .select("column_name").distinct().collect())
    return sorted(r.column_name for r in rows)


def read_as(df: DataFrame, object_name: str, principal: str, privs: DataFrame,
            columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``df`` restricted to what ``principal`` may SELECT, or refuse.

    With ``columns``, the read is all or nothing: one forbidden column raises
    PermissionError.  With ``None``, the permitted columns are returned in the
    table's order; no permitted column raises PermissionError.
    """
    allowed = set(permitted_columns(privs, principal, object_name))
    if columns is not None:
        missing = [c for c in columns if c not in allowed]
        if missing:
            raise PermissionError(f"{principal} may not read {object_name}.{', '.join(missing)}")
        return df.select(*columns)
    keep = [c for c in df.columns if c in allowed]
    if not keep:
        raise PermissionError(f"{principal} may read no column of {object_name}")
    return df.select(*keep)


def write_as(incoming: DataFrame, object_name: str, privs: DataFrame, object_columns: DataFrame,
             principal_col: str = "principal") -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, refused) by whether their principal may INSERT them.

    A principal may insert into ``object_name`` when it holds INSERT on every
    catalog column of the object (INSERT does not imply SELECT, nor the
    reverse).  Rows with an unknown principal are refused.
    """
    cols = (object_columns.where(F.col("object_name") == object_name)
            .select("column_name").distinct())
    n_cols = cols.count()
    holders = (privs.where((F.col("action") == "INSERT") & (F.col("object_name") == object_name))
               .join(cols, "column_name", "left_semi")
               .groupBy("principal").agg(F.count_distinct("column_name").alias("__n"))
               .where(F.col("__n") == n_cols)
               .select(F.col("principal").alias(principal_col)))
    return (incoming.join(holders, principal_col, "left_semi"),
            incoming.join(holders, principal_col, "left_anti"))


def secure_view(df: DataFrame, sensitive: Sequence[str], name: str | None = None) -> DataFrame:
    """A projection without the sensitive columns, optionally published as a session view."""
    out = df.drop(*sensitive)
    if name:
        out.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    return out


def mac_filter(df: DataFrame, label: str, clearances: DataFrame, principal: str,
               principal_col: str = "login", clearance_col: str = "clearance") -> DataFrame:
    """Mandatory access control, no read up (Bell and LaPadula).

    Keeps the rows whose ``label`` is at or below the clearance of one
    principal; a NULL label, a NULL clearance or an unknown principal keeps
    nothing.  The principal's clearance is one row (keys are unique), so it is
    broadcast.
    """
    c = (clearances.where(F.col(principal_col) == principal)
         .select(F.col(clearance_col).alias("__clearance")).where(F.col("__clearance").isNotNull()))
    return (df.join(F.broadcast(c), F.col(label) <= F.col("__clearance"))
            .drop("__clearance"))
