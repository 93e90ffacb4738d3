"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet and read again,
so a run survives lost executors and no stage depends on another's plan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capcast.llm.decontamination import contamination, text_key
from capcast.llm.line_dedup import dedup_lines
from capcast.llm.near_duplicates import near_duplicates
from capcast.llm.packing import pack_documents
from capcast.llm.quality_classifier import labelled_documents, score_quality, train_classifier
from capcast.llm.storage import stored
from capcast.session import checkpoint_root
from capcast.sources.tables import read_table

LEAST_QUALITY = 0.3


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    while name in docs.columns:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the labelled ones, rejects.

    Null and empty texts are scored like others. Repeated rows and rows without a doc_id are judged each on its own.
    """
    model = train_classifier(labelled_documents(docs, read_table(spark, tables, "labels")), docs)
    return score_quality(docs, model).filter(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that repeat an earlier line, and what is left of documents that lose more than half their text.

    Such a document is mostly a copy, and its rest would be too short for the next
    stage to see that. Null and empty texts and rows without a doc_id stay.
    """
    whole = _unused(docs, "whole_chars")
    left = dedup_lines(docs.withColumn(whole, F.coalesce(F.char_length("text"), F.lit(0))))
    kept = left.filter(2 * F.coalesce(F.char_length("text"), F.lit(0)) >= F.col(whole)).drop(whole)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; rows without a doc_id stay.

    Different texts with the same doc_id count as documents of their own. All
    but one of them get a key above other ids, which is used only here, so they
    come after other documents of their group.
    """
    digest = F.xxhash64("text")
    key, copy, least = (_unused(docs, name) for name in ("own_key", "copy_number", "least_digest"))
    shared = stored(docs.filter("doc_id is not null").groupBy("doc_id").agg(F.min(digest).alias(least), F.max(digest).alias("most"))
                    .filter(F.col(least) != F.col("most")).select("doc_id", least))
    own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = docs.filter("doc_id is not null").join(shared, "doc_id", "left").withColumn(
        key, F.when(digest != F.col(least), own).otherwise(F.col("doc_id").cast("long")))
    later = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).filter("component_id <> doc_id").select(
        F.col("doc_id").alias(key)).distinct()
    first = keyed.join(later, key, "left_anti").withColumn(copy, F.row_number().over(Window.partitionBy(key).orderBy(key))).filter(F.col(copy) == 1)
    return first.select(docs.columns).union(docs.filter("doc_id is null"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark passages.

    Each row is judged by its own text, also where rows share a doc_id or have none. Null and empty texts stay.
    """
    found = contamination(docs, read_table(spark, tables, "benchmark")).filter("contaminated").select(
        F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).distinct()
    held = (text_key() == found["found_key"]) & docs["doc_id"].eqNullSafe(found["found_id"])
    return docs.join(found, held, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place all remaining documents in training sequences.

    A null or empty text is a piece of one token, the end mark. Repeated rows and rows without a doc_id are packed as they come.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces.

    Each stage's table lies below the session's checkpoint folder, in a new
    folder per run.
    """
    folder = f"{checkpoint_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
