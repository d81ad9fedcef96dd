"""Predefined pipelines that run the corpus operators on a directory of ``<name>.parquet`` tables.

Each pipeline takes ``(spark, data_dir)``, processes a full table and returns one row per input
row. Texts and token ids are reported as digests, which makes two runs cheap to compare.
``plans_sql`` provides DuckDB reference queries for testing some of the results.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import bpe, quality, toxicity
from turnout.llm.embedding_dedup import find_near_duplicate_vectors
from turnout.llm.exact_dedup import find_exact_duplicates
from turnout.llm.jaccard_join import find_near_duplicates
from turnout.llm.licenses import scan_licenses
from turnout.llm.packing import pack_sequences
from turnout.llm.substring_dedup import remove_duplicate_spans
from turnout.llm.tables import select_id_and_text, materialize, text_or_empty
from turnout.sources.dataset import table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_ranks_path(tokenizer_dir: str | None = None) -> str:
    """Return the multilingual vocabulary path, defaulting to the local TOKENIZER_DIR directory."""
    base_dir = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{base_dir.rstrip('/')}/{RANKS_FILE}"


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document and decode it again."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    return bpe.round_trip(docs, get_ranks_path(tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a 20% holdout, then score every document."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    docs = read_table(spark, data_dir, "documents")
    statistics = materialize(
        quality.compute_document_statistics(docs), "document-statistics"
    )
    model = quality.fit_quality(
        statistics, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return quality.score_quality(statistics, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a Jaccard similarity of at least 75% over five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Count each document's tokens and pack them. Identical texts form one duplicate cluster."""
    clustered_docs = docs.select(
        "doc_id", "source", F.xxhash64(text_or_empty()).alias("cluster_id"), "text"
    )
    return pack_sequences(
        bpe.count_tokens(clustered_docs, get_ranks_path(tokenizer_dir))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens. Returns one row per document piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word window that also occurs in a document with a smaller id."""
    deduplicated = remove_duplicate_spans(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")
    )
    n_spaces = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" ")))
    n_kept = F.when(F.col("words") == "", 0).otherwise(n_spaces + 1)
    return deduplicated.withColumn("words", normalized_text).select(
        "doc_id",
        (n_kept + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2("words", 256).alias("kept_sha256"),
    )


def exact_copy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents and keep the largest id in each group."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_from_flags(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document in each toxicity category and flag those to reject."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir))
