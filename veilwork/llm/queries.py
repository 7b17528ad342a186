"""The text operators applied to the stored tables. Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilwork.llm import bpe, codes, contamination, licenses, lines, mixing, simhash, substrings, toxicity
from veilwork.llm.text import stored, with_key
from veilwork.sources.tables import read_table


def cut_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere too."""
    docs = read_table(spark, data_dir, "documents")
    cut = substrings.cut_repeats(docs.select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def cut_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without later copies of repeated line runs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License and copyright notices in each document."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    starts = F.col("base_starts")
    return found.select("doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
                        F.array_min(starts).cast("long").alias("first_word"),
                        F.array_max(starts).cast("long").alias("last_word"),
                        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
                        "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> DataFrame:
    """``docs`` with ``score``, learned from about ``max_labels`` labels, drawn by id from those that are not held out.

    This bound is what lets the labels be sent to the documents instead of
    shuffling all texts.
    """
    known = labels.filter("toxic is not null").filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    share = min(1.0, max_labels / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    characters = toxicity.character_model(docs)
    labelled = docs.select("doc_id", "text").join(F.broadcast(known.filter(drawn)), "doc_id")
    return toxicity.score_toxicity(docs, characters, toxicity.fit(labelled, characters))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    scored = toxicity_scores(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                             read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    names = lambda items: F.array_join(F.sort_array(F.transform(items, lambda i: i.cast("string"))), ",")
    return with_key(docs).select("doc_id", "_key").join(found, "_key").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names("items"), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"), names("near_items").alias("near_items"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of 150% of the corpus takes."""
    docs = mixing.measured(read_table(spark, data_dir, "documents"))
    return mixing.mix_sources(docs.select("doc_id", "source", "size", "weight")).select(
        "doc_id", "size", "source_size", "target", "taken", "epochs", "source")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Each document's text as tokens, and read back from them."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = bpe.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), file)
    # Stored first, so that a task never has a Python worker for encoding and one for decoding at once.
    docs = stored(docs.drop("text"), "encoded_documents", "zstd")
    return docs.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                       F.sha2(bpe.decode_tokens(F.col("tokens"), file), 256).alias("decoded_sha256"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as 16 bytes, with what this loses, also in all per label."""
    coded, books = codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = stored(coded, "vector_codes")
    label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
