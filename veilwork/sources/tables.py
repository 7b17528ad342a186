"""Declared schemas, typed reads and snapshot writes.

Every table is one Parquet dataset under a base folder.  Reads check the file
schema against the declared one and fail on a mismatch, so a job never runs
on silently re-typed data.  Writes always go to a fresh folder, never over a
dataset that the same plan is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(19, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EMPLOYEE_FIELDS = (
    ("emp_id", _L), ("full_name", _S), ("salary", _MONEY), ("dept_id", _I),
    ("title", _S), ("security_level", _I), ("loaded_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "employees": _schema(*EMPLOYEE_FIELDS),
    "employee_updates": _schema(
        ("update_id", _L), ("emp_id", _L), ("op", _S), ("changed_columns", T.ArrayType(_S)),
        ("full_name", _S), ("salary", _MONEY), ("dept_id", _I), ("title", _S),
        ("security_level", _I), ("changed_by", _S), ("changed_at", _TS)),
    "id_map": _schema(
        ("emp_id", _L), ("name_public_id", _S), ("salary_public_id", _S), ("issued_at", _TS)),
    "departments": _schema(("dept_id", _I), ("dept_name", _S)),
    "titles": _schema(("title_name", _S), ("grade", _S)),
    "bonus_map": _schema(("dept_id", _I), ("grade", _S), ("bonus", _MONEY)),
    "logins": _schema(("login", _S), ("user_name", _S), ("clearance", _I), ("created_at", _TS)),
    "member_events": _schema(
        ("seq", _L), ("op", _S), ("member", _S), ("role_name", _S), ("logged_at", _TS)),
    "perm_events": _schema(
        ("seq", _L), ("op", _S), ("grantee", _S), ("action", _S), ("object_name", _S),
        ("column_name", _S), ("logged_at", _TS)),
    "role_conflicts": _schema(("role_a", _S), ("role_b", _S), ("reason", _S)),
    "object_columns": _schema(
        ("object_name", _S), ("object_kind", _S), ("owner", _S), ("column_name", _S),
        ("source_object", _S), ("source_column", _S)),
    "access_log": _schema(
        ("request_id", _L), ("login", _S), ("action", _S), ("object_name", _S),
        ("columns", T.ArrayType(_S)), ("query_text", _S), ("client_app", _S),
        ("requested_at", _TS), ("received_at", _TS)),
    "aggregate_queries": _schema(
        ("query_id", _L), ("analyst", _S), ("member_ids", T.ArrayType(_L)), ("statistic", _S),
        ("submitted_at", _TS)),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", T.DoubleType()),
        ("c_mktsegment", _S)),
    "supplier": _schema(
        ("s_suppkey", _L), ("s_name", _S), ("s_nationkey", _I), ("s_acctbal", T.DoubleType())),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
        ("l_quantity", T.DoubleType()), ("l_extendedprice", T.DoubleType()),
        ("l_discount", T.DoubleType()), ("l_tax", T.DoubleType()), ("l_returnflag", _S),
        ("l_linestatus", _S), ("l_shipdate", _TS)),
    "events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S),
        ("value", T.DoubleType()), ("props", _S)),
}


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(declared.elementType, stored.elementType)
    return declared == stored


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; raise SchemaMismatch on a difference.

    The stored schema comes from the Parquet footers (no data is scanned).  The
    result has exactly the declared columns, in declared order, so column
    pruning and filter pushdown still reach the scan.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    declared = SCHEMAS.get(name)
    if declared is None:
        return df
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif not _compatible(f.dataType, stored[f.name]):
            problems.append(f"{f.name}: stored {stored[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def work_root(spark: SparkSession) -> str:
    """Shared folder for snapshots and checkpoints.

    Taken from ``spark.checkpoint.dir`` (which must name shared storage on a
    cluster); the warehouse folder is the fallback when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """The parent of all written tables: ``veilwork.output.dir``, or a folder in the shared work root."""
    return (spark.conf.get("veilwork.output.dir", None) or (work_root(spark) + "/veilwork_out")).rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, run-unique folder for one job's written tables.

    A fresh folder per run means a write never replaces a dataset another plan
    may still read.  last_output() finds the folder again.
    """
    path = f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"
    spark.conf.set(f"veilwork.last.{job}", path)
    return path


def last_output(spark: SparkSession, job: str, name: str = "") -> DataFrame:
    """What the session's latest run of ``job`` wrote, or the table ``name`` beside it, such as its quarantine."""
    return spark.read.parquet(f"{spark.conf.get(f'veilwork.last.{job}')}/{name}")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table read back.

    Reading back pins values such as random IDs: every later reader sees what
    was stored, never a re-evaluation.
    """
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
