"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py run --data FOLDER --save-to TABLE

Each stage consumes the previous stage's output and accepts empty input. All but the last preserve
the input schema, including any extra columns regardless of their names. Both classifiers are
trained on the labelled documents in the data folder, so upstream filtering does not affect them.
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, struct

from tillhouse.cli import run_query
from tillhouse.llm import queries
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import score_quality
from tillhouse.llm.secret_samples import build_labelled_samples
from tillhouse.llm.secret_scan import fit_secret_model, redact_secrets
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.llm.vocabulary import get_tokenizer_path
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7, which includes null and blank texts."""
    scored_df = score_quality(
        _wrap_rows(docs), queries.train_quality_model(spark, sf_dir)
    )
    return _filter_and_unwrap_rows(scored_df, col("score") >= queries.QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher. Null text is scored as empty."""
    scored_df = score_toxicity(
        _wrap_rows(docs), queries.train_toxicity_model(spark, sf_dir)
    )
    return _filter_and_unwrap_rows(scored_df, col("score") < queries.TOXICITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest doc_id in each near-duplicate group.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Rows with no words or a null doc_id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute n_chars. No rows are dropped, and null text stays null."""
    redacted_df = redact_secrets(docs, fit_secret_model(build_labelled_samples(docs)))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the pieces with their token IDs.

    Null text is treated as empty.
    """
    pieces_df = pack_documents(
        docs, get_tokenizer_path(queries.BYTE_TOKENIZER), queries.END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("tokens"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in sf_dir, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the text and a struct of the full row, so scorers cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))


def _filter_and_unwrap_rows(scored_df: DataFrame, condition: Column) -> DataFrame:
    return scored_df.where(condition).select("row.*")


if __name__ == "__main__":
    sys.exit(run_query([run]))
