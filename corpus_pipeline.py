"""Clean a corpus for training, from raw documents to a weighted mix.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; ``run`` writes
it to the shared work folder and gives what was written to the next stage.

All stages take NULLs in any column, texts of any length and empty tables. NULL
and empty texts are clean and near duplicates of each other, so one of them stays
until the mix, which takes nothing from it. Rows equal in ``doc_id`` and text share
every decision but the near-duplicate stage's, which keeps one of them. Other
columns keep their values, also if named like those that a stage works with;
names that begin with ``_`` are reserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veilwork.llm import contamination, lines, mixing, simhash
from veilwork.llm.queries import toxicity_scores
from veilwork.llm.text import stored
from veilwork.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    aside = docs.withColumnsRenamed({"score": "_own_score"})
    clean = toxicity_scores(aside, read_table(spark, data_dir, "labels")).filter("score < 0.5").drop("score")
    return clean.withColumnsRenamed({"_own_score": "score"}).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without later copies of repeated line runs; ``n_chars`` follows the text."""
    cut = lines.drop_repeated_lines(docs).selectExpr("*", "length(text) as _left")
    return cut.withColumn("n_chars", cut["_left"].cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with how many of their words it takes; a ``size`` of their own stays instead of the word count."""
    own = [c for c in ("size", "weight") if c in docs.columns]
    aside = docs.withColumnsRenamed({c: f"_own_{c}" for c in own})
    mixed = mixing.mix_sources(mixing.measured(aside)).filter("taken > 0")
    return mixed.drop("weight", *own).withColumnsRenamed({f"_own_{c}": c for c in own})


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
