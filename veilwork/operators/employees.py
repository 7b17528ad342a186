"""The employee table: validation, current versions and the change feed.

The stored table holds one row per load of an employee, with exact repeats,
conflicting reloads and invalid rows.  ``current_employees`` turns it into one
valid row per ``emp_id``; the change-feed operators fold INSERT, UPDATE and
DELETE events into a new snapshot with aggregations only (no per-key sorting
and no Python), so a hot ``emp_id`` is combined map-side like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_COLUMNS = ["full_name", "salary", "dept_id", "title", "security_level"]
EMPLOYEE_COLUMNS = ["emp_id", *VALUE_COLUMNS, "loaded_at"]
SENSITIVE_COLUMNS = ["salary", "security_level"]

# Limits from the employee table's declared column sizes.
MAX_NAME_CHARS = 100
MAX_TITLE_CHARS = 50


def invalid_reason(full_name: Column, salary: Column, title: Column) -> Column:
    """First reason an employee row is unusable, or NULL when it is valid."""
    return (F.when(full_name.isNull(), F.lit("null_full_name"))
            .when(salary.isNull(), F.lit("null_salary"))
            .when(F.length(full_name) > MAX_NAME_CHARS, F.lit("full_name_too_long"))
            .when(F.coalesce(F.length(title) > MAX_TITLE_CHARS, F.lit(False)),
                  F.lit("title_too_long")))


def validate_employees(employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct stored rows into (valid rows, bad rows with a ``reason``)."""
    tagged = employees.distinct().withColumn(
        "reason", invalid_reason(F.col("full_name"), F.col("salary"), F.col("title")))
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def latest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order_cols`` in turn, NULL lowest.

    Done as ``max`` of a struct, which aggregates partially before the shuffle
    instead of sorting every key's rows in one task.
    """
    rest = [c for c in df.columns if c != key and c not in order_cols]
    best = df.groupBy(key).agg(F.max(F.struct(*order_cols, *rest)).alias("__best"))
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in df.columns if c != key])


def current_employees(employees: DataFrame) -> DataFrame:
    """The current employees: one valid row per ``emp_id``.

    Exact repeats count once; rows with a NULL name or salary, a name over 100
    or a title over 50 characters are dropped first, so a bad row never
    displaces a good one.  Among the rest the latest ``loaded_at`` wins, ties
    going to the greatest salary, then name, department, title and security
    level (NULL lowest).  Values are kept exactly as stored.
    """
    good, _ = validate_employees(employees)
    cur = latest_per_key(good, "emp_id",
                         ["loaded_at", "salary", "full_name", "dept_id", "title", "security_level"])
    return cur.select(*EMPLOYEE_COLUMNS)


def distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (rows sharing an update_id are copies)."""
    return updates.dropDuplicates(["update_id"])


def _order_key(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}changed_at").alias("t"), F.col(f"{prefix}update_id").alias("u"))


def _last_updates_per_column(updates: DataFrame) -> DataFrame:
    """Per emp_id: for each value column, the last UPDATE naming it, as a struct.

    ``set_<col>`` is NULL when no UPDATE names the column, otherwise a struct
    whose ``v`` is the new value (possibly NULL).  ``last_update`` is the
    order key of the emp_id's last UPDATE.
    """
    aggs = []
    for c in VALUE_COLUMNS:
        named = F.coalesce(F.array_contains("changed_columns", F.lit(c)), F.lit(False))
        aggs.append(F.max(F.when(named, F.struct(
            F.col("changed_at").alias("t"), F.col("update_id").alias("u"),
            F.col(c).alias("v")))).alias(f"set_{c}"))
    aggs.append(F.max(_order_key()).alias("last_update"))
    return updates.groupBy("emp_id").agg(*aggs)


def change_summary(updates: DataFrame, *also_by: str) -> DataFrame:
    """Per emp_id (and the columns ``also_by``), the aggregates that decide the fold of its changes.

    ``life`` is the last INSERT or DELETE (by changed_at, then update_id) with
    its values; ``set_<col>`` the last UPDATE naming each column and
    ``last_update`` the last UPDATE overall.  Every aggregate is a ``max``, so
    a change delivered twice has no further effect, partial aggregation applies
    and the same aggregates can be kept as streaming state.
    """
    ins_del = F.col("op").isin("INSERT", "DELETE")
    is_upd = F.col("op") == "UPDATE"
    aggs = [F.max(F.when(ins_del, F.struct(
        F.col("changed_at").alias("t"), F.col("update_id").alias("u"), F.col("op").alias("op"),
        *[F.col(c).alias(c) for c in VALUE_COLUMNS]))).alias("life")]
    for c in VALUE_COLUMNS:
        named = is_upd & F.coalesce(F.array_contains("changed_columns", F.lit(c)), F.lit(False))
        aggs.append(F.max(F.when(named, F.struct(
            F.col("changed_at").alias("t"), F.col("update_id").alias("u"),
            F.col(c).alias("v")))).alias(f"set_{c}"))
    aggs.append(F.max(F.when(is_upd, _order_key())).alias("last_update"))
    return updates.groupBy("emp_id", *also_by).agg(*aggs)


def _after(change: str, life: str = "life") -> F.Column:
    """True when the change struct is later than the life event (or there is none)."""
    key = F.struct(F.col(f"{change}.t").alias("t"), F.col(f"{change}.u").alias("u"))
    life_key = F.struct(F.col(f"{life}.t").alias("t"), F.col(f"{life}.u").alias("u"))
    return F.col(change).isNotNull() & (F.col(life).isNull() | (key > life_key))


def fold_changes(current: DataFrame, summary: DataFrame, keep_deleted: bool = False,
                 also: Sequence[str] = ()) -> DataFrame:
    """Apply per-emp change summaries to current rows (see ``apply_changes``).

    Columns of ``summary`` named in ``also`` are kept.

    With ``keep_deleted``, emp_ids whose row ends absent are kept with an
    ``exists`` flag of False (for upsert logs); otherwise they are dropped.
    """
    cur = current.select(*EMPLOYEE_COLUMNS).withColumn("__base", F.lit(True))
    j = cur.join(summary, "emp_id", "full_outer")
    life_op = F.col("life.op")
    exists = (F.when(life_op == "DELETE", F.lit(False))
              .when(life_op == "INSERT", F.lit(True))
              .otherwise(F.coalesce(F.col("__base"), F.lit(False))))
    cols = []
    for c in VALUE_COLUMNS:
        base = F.when(life_op == "INSERT", F.col(f"life.{c}")).otherwise(F.col(c))
        cols.append(F.when(_after(f"set_{c}"), F.col(f"set_{c}.v")).otherwise(base).alias(c))
    upd_t = F.when(_after("last_update"), F.col("last_update.t"))
    life_t = F.when(life_op == "INSERT", F.col("life.t"))
    loaded = F.coalesce(F.greatest(upd_t, life_t), F.col("loaded_at"))
    out = j.select("emp_id", *also, *cols, loaded.alias("loaded_at"), exists.alias("exists"))
    return out if keep_deleted else out.where(F.col("exists")).drop("exists")


def apply_changes(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold a change feed into the current employees, in event-time order.

    Per emp_id, changes take effect in ``changed_at`` order, ties by
    ``update_id``, whatever their arrival order.  The last INSERT or DELETE
    decides whether the row exists (INSERT sets all five value columns); an
    UPDATE after it (or after the start when there is none) sets exactly the
    columns it names, NULL included, and only on an existing row.  Since the
    last UPDATE naming a column is the only one that can matter, one
    aggregation per emp_id decides everything.  A changed row's ``loaded_at``
    is the ``changed_at`` of its last applied change.  Returns all resulting
    rows, valid or not; see ``split_valid``.
    """
    return fold_changes(current, change_summary(distinct_changes(updates)))


def monthly_states(current: DataFrame, updates: DataFrame) -> DataFrame:
    """``emp_id, month`` and value columns: an employee at the start (``month`` NULL) and after each month with changes.

    ``month`` is the month's first day. ``present`` is False where the employee
    has no row or an invalid one. Months without changes to an employee have no
    row, so the table grows with the changes, not with employees times months.
    """
    monthly = change_summary(distinct_changes(updates).withColumn("month", F.trunc("changed_at", "month")), "month")
    so_far = Window.partitionBy("emp_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    parts = [c for c in monthly.columns if c not in ("emp_id", "month")]
    summary = monthly.select("emp_id", "month", *[F.max(c).over(so_far).alias(c) for c in parts])
    after = fold_changes(current, summary, keep_deleted=True, also=["month"]).where("month is not null")
    valid = invalid_reason(F.col("full_name"), F.col("salary"), F.col("title")).isNull()
    start = current.select("emp_id", F.lit(None).cast("date").alias("month"), *VALUE_COLUMNS, F.lit(True).alias("present"))
    return start.unionByName(after.select("emp_id", "month", *VALUE_COLUMNS, (F.col("exists") & valid).alias("present")))


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with ``reason``) of an employee snapshot."""
    tagged = rows.withColumn("reason", invalid_reason(F.col("full_name"), F.col("salary"),
                                                      F.col("title")))
    return (tagged.filter(F.col("reason").isNull()).drop("reason"),
            tagged.filter(F.col("reason").isNotNull()))


def append_inserts(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored rows plus one row per distinct INSERT change (``loaded_at`` = ``changed_at``).

    Columns are matched by name; existing keys are not merged.
    """
    ins = (distinct_changes(updates).filter(F.col("op") == "INSERT")
           .select("emp_id", *VALUE_COLUMNS, F.col("changed_at").alias("loaded_at")))
    return employees.select(*EMPLOYEE_COLUMNS).unionByName(ins)


def update_stored_rows(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply UPDATE changes to every distinct stored row of their emp_id.

    Each column takes the value of the last UPDATE naming it (``changed_at``,
    then ``update_id``), NULL included; ``loaded_at`` becomes the last UPDATE's
    time.  INSERTs, DELETEs and UPDATEs of absent emp_ids are ignored.
    """
    ups = distinct_changes(updates).filter(F.col("op") == "UPDATE")
    last = _last_updates_per_column(ups)
    rows = employees.select(*EMPLOYEE_COLUMNS).distinct()
    j = rows.join(last, "emp_id", "left")
    cols = [F.when(F.col(f"set_{c}").isNotNull(), F.col(f"set_{c}.v")).otherwise(F.col(c)).alias(c)
            for c in VALUE_COLUMNS]
    return j.select("emp_id", *cols,
                    F.coalesce(F.col("last_update.t"), F.col("loaded_at")).alias("loaded_at"))


def deleted_keys(updates: DataFrame) -> DataFrame:
    """emp_ids whose latest INSERT-or-DELETE change is a DELETE."""
    return (distinct_changes(updates).filter(F.col("op").isin("INSERT", "DELETE"))
            .groupBy("emp_id")
            .agg(F.max(F.struct("changed_at", "update_id", "op")).alias("last"))
            .filter(F.col("last.op") == "DELETE")
            .select("emp_id"))


def delete_stored_rows(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Every stored row whose emp_id is not deleted by the feed, repeats kept."""
    return employees.join(deleted_keys(updates), "emp_id", "left_anti").select(*EMPLOYEE_COLUMNS)
