"""Cleans, deduplicates and packs a document corpus for training.

Each stage takes ``(spark, docs, data_folder)`` and returns what it keeps;
``run`` writes every stage's result and reads it back as the next one's input.

Null and empty texts fail the first stage.  Rows that repeat an id are judged by
their own texts, and copies count as near duplicates.  All stages but the last
return the columns that they were given, whatever other columns there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import packing, quality, similarity_join, toxicity
from millrace.llm.columns import bound_batches
from millrace.llm.jobs import toxicity_model, vocabulary
from millrace.llm.tables import write_and_read
from millrace.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score as clean, by a model trained on the folder's labelled documents."""
    bound_batches(spark)
    packed = docs.select("text", F.struct(*docs.columns).alias("_document"))
    scored = toxicity.score_toxicity(packed, toxicity_model(spark, base_dir))
    return scored.where("score < 0.5").select("_document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    bound_batches(spark)
    return similarity_join.keep_one_of_each_group(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each piece of a document, and its place in a sequence of 1024 tokens."""
    bound_batches(spark)
    return packing.pack(packing.tokenize_pieces(docs.select("doc_id", "text"), vocabulary("byte_bpe_50k.json")))


STAGES = [("quality", good_quality), ("toxicity", not_toxic), ("near_duplicates", one_of_each_group), ("packing", packed)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result of the last stage over the documents of a data folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
