"""Corpus jobs over the tables of a data folder; each takes ``(spark, data_folder)``.

Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (byte_bpe, chat_format, main_text, nearest_vectors, packing, prefix_tree, quality, similarity_join,
                          token_alignment, toxicity, training_order, urls)
from millrace.llm.columns import bound_batches
from millrace.llm.tables import new_folder, write_and_read
from millrace.llm.token_counts import with_token_counts
from millrace.sources.tables import read_table

#: Which sites and languages to crawl.
URL_RULES = [
    urls.UrlRule("allow", "com"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
]
LONGEST_CONTEXT = 2048


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_texts(spark: SparkSession, base_dir: str, table: str = "documents") -> DataFrame:
    """A table of long texts, with Arrow batches limited by bytes."""
    bound_batches(spark)
    return read_table(spark, base_dir, table)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    judged = quality.judge_profiles(quality.profile_text(docs).drop("text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def held_out(doc_id: str = "doc_id"):
    """A fixed fifth of the documents, never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents that are not held out."""
    labels = read_table(spark, base_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    return toxicity.train_toxicity(docs.join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and verdict of every document, and how many toxic passages it has."""
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, base_dir))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host and path of every page, the rule that fits best, and whether the page may be used."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_texts(spark, base_dir).select("doc_id", "text"), ranks).select("doc_id", "ids")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    pieces = packing.tokenize_pieces(docs, vocabulary("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context."""
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    return with_token_counts(docs, vocabulary("word_bpe_49k.json")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > LONGEST_CONTEXT).alias("over_limit"))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    return similarity_join.similar_groups(docs, similarity_join.SimilarityJoin(words=3, percent=90))


def main_page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_texts(spark, base_dir, "pages").select("page_id", "url", "html")
    return main_text.main_texts(pages).withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    table = read_texts(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors.nearest_vectors(table, table.where(F.col("vec_id") % 100 == 0))


def training_shards(spark: SparkSession, base_dir: str, path: str | None = None, capacity: int = 1024,
                    shard_bytes: int = 1 << 20) -> DataFrame:
    """Writes all documents as shuffled records of 1024 tokens; returns where each record lies.

    The shards go to ``path``, by default a new folder below the shared one,
    and hold about ``shard_bytes`` bytes of text each.
    """
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = packing.tokenize_pieces(docs, vocabulary("byte_bpe_50k.json"), capacity)
    records = pieces.withColumn("tokens", training_order.narrow_ids(F.col("tokens")))
    placed = training_order.write_shards(records, 2 * capacity, path or new_folder(spark, "training-shards"),
                                         shards=total // shard_bytes + 1, key=1)
    return placed.select("doc_id", "piece", F.col("length").cast("long").alias("length"), "slot", "shard", "byte_offset")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Formats conversations for training, and returns digests of the turns and trained texts read back from the result."""
    formatted = chat_format.format_conversations(turns)
    trained = chat_format.read_trained_texts(F.col("formatted"), F.col("loss_runs"))
    read = formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                            F.array_join(trained, "").alias("trained"), F.length("formatted").alias("size"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
                       F.col("size").cast("long").alias("formatted_chars"))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each key, joined by commas; the rows of a key follow each other."""
    def row(key: bytes, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "digest": [digest.hexdigest()]})

    last, digest = None, None
    for batch in batches:
        texts = pc.binary_join(batch["ids"].cast(pa.list_(pa.string())), ",")
        for key, text in zip(batch["key"].to_pylist(), texts.to_pylist()):
            if key == last:
                digest.update(f",{text}".encode())
                continue
            if last is not None:
                yield row(last, digest)
            last, digest = key, sha256(text.encode())
    if last is not None:
        yield row(last, digest)


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations (``conv_id``, ``turns``), and what storing it once would save."""
    ordered = prefix_tree.sorted_conversations(conversations)
    ends = prefix_tree.ending_conversations(ordered).repartition("key").sortWithinPartitions("key", "first_id")
    digests = ends.mapInArrow(_list_digests, "key binary, digest string")
    nodes = prefix_tree.prefix_nodes(ordered).join(digests, "key", "left")
    return nodes.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                        "n_leaves", "saved_tokens", F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def token_correspondence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    aligned = token_alignment.align_texts(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    groups = F.col("alignment.groups")
    figures = [F.col(f"alignment.{name}").alias(name) for name in ("n_a", "n_b", "n_groups", "n_links")]
    stored = write_and_read(aligned.select(
        "doc_id", *figures, F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256)).alias("groups_sha256"),
        F.col("alignment").dropFields("groups").alias("alignment")), "token-alignment")
    return token_alignment.with_link_counts(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
