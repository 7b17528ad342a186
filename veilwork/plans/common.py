"""Shared steps of the jobs: typed reads and the current employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veilwork.operators.employees import current_employees
from veilwork.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def employees_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current employees (one valid row per emp_id) of the stored table."""
    return current_employees(read_table(spark, data_dir, "employees"))
