"""Rows that are only ever added and outlive the session, such as pseudonyms that must never change.

A ledger is a folder with one sub-folder per batch and an index of the batches
that were written completely. Readers go by the index, so a batch that broke
off is never seen, and nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """All rows added so far; None if there are none."""
    try:
        index = spark.read.schema("batch string").parquet(f"{folder}/index")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    batches = [f"{folder}/{row['batch']}" for row in index.collect()]  # one name for each run that added rows
    return spark.read.parquet(*batches) if batches else None


def add_to_ledger(df: DataFrame, folder: str) -> None:
    """Add the rows of ``df`` as one batch."""
    batch = uuid.uuid4().hex
    df.write.parquet(f"{folder}/{batch}")
    df.sparkSession.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("append").parquet(f"{folder}/index")
