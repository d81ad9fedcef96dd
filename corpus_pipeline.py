"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory. All stages
except the last preserve the input columns. Empty input produces empty output, and null text is
treated as empty. Each stage documents how it handles duplicate or null ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.exact_dedup import drop_exact_duplicates
from turnout.llm.jaccard_join import drop_near_duplicates
from turnout.llm.plans import pack_documents, read_table, train_toxicity_model
from turnout.llm.substring_dedup import remove_duplicate_spans
from turnout.llm.tables import scratch_tables, materialize
from turnout.llm.toxicity import drop_toxic


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop each row classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, plus all rows with a null id."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50+ words that also occur under a smaller id, and update ``n_chars``.

    Documents that have every word removed are dropped. Rows with a null id are unchanged.
    """
    deduped_df = remove_duplicate_spans(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("n_removed") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"[^ \t-\r]"))
        .select(F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Assign each chunk of each row to a 2,048-token sequence and an offset within it."""
    return pack_documents(docs)


PIPELINE_STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("ngram_jaccard_join", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("best_fit_packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    *filter_stages, (_, last_stage) = PIPELINE_STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "corpus-pipeline") as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), "packed-corpus")
