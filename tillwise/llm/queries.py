"""Queries over the tables ``documents``, ``embeddings``, ``benchmark`` and ``labels`` of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.decontamination import benchmark_matches
from tillwise.llm.filter_audit import audit_filters
from tillwise.llm.language_model import score_texts, train_language_model
from tillwise.llm.licenses import find_licenses
from tillwise.llm.near_duplicates import near_duplicates, with_clusters
from tillwise.llm.packing import measured, pack_documents
from tillwise.llm.sharding import shard_documents
from tillwise.llm.similar_vectors import similar_vectors
from tillwise.llm.source_mixing import mix_documents
from tillwise.llm.token_alignment import link_statistics
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.token_files import read_token_files, token_checksums, write_token_files
from tillwise.llm.toxicity import score_toxicity, train_toxicity
from tillwise.session import fresh_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """Deals documents to training and evaluation by a checksum of their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(0))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, in any order."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and how much of it fits a context of 4,096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in eight shards of nearly equal size."""
    return shard_documents(read_table(spark, tables_dir, "documents"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_texts(docs, train_language_model(docs.where(id_remainder(10) != 0)))
    return scored.select("doc_id", (id_remainder(10) == 0).alias("held_out"), *scored.columns[1:])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by similar four-word shingle sets."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_toxicity(docs, labels.where(id_remainder(5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids in ORC files, and check what is read back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_path(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer, path)
    return token_checksums(read_token_files(spark, path))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 8,192 bytes, apart from their near duplicates."""
    docs = with_clusters(read_table(spark, tables_dir, "documents"), prepare=measured)
    return pack_documents(docs, cluster="cluster")


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings grouped by a cosine of 0.95 or more."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))


def token_links(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, against their links in all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return link_statistics(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order.

    A: under 50 words; B: under 65 % of the words are distinct; C: more than
    5 % capital letters; D: a sign of markup or code; E: repeats another text.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "text", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    return audit_filters(docs, read_table(spark, tables_dir, "labels"), {
        "A": F.size("words") < 50,
        "B": 100 * F.size(F.array_distinct("words")) < 65 * F.size("words"),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }, repeats="E")


def weighted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of one and a half times all words, whose sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    # one row per source
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (5, 2, 1))), turn % 3 + 1).alias("weight"))
    return mix_documents(docs, weights).select("doc_id", "size", "source_size", "target", "taken", "source", "pieces")
