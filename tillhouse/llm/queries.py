"""Corpus operators with production settings, applied to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tillhouse.llm.bpe import round_trip
from tillhouse.llm.labels import is_held_out, select_training_labels
from tillhouse.llm.near_duplicates import near_duplicates
from tillhouse.llm.neighbours import build_index, search_index
from tillhouse.llm.odd_sketches import SimilarityConfig
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import LineCrf, fit_quality, score_quality
from tillhouse.llm.secret_samples import build_labelled_samples
from tillhouse.llm.sharding import write_shards
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillhouse.llm.vocabulary import get_tokenizer_path
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 1024
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-level token count and hashes of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip(docs, get_tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 64 MiB and return their shard assignments."""
    sharded = write_shards(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "shards")
    )
    return sharded.select("doc_id", "shard_id", "shard_depth", "n_bytes")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    crc = crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        score_quality(docs, train_quality_model(spark, data_dir)), QUALITY_THRESHOLD
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vec_id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search_index(
        materialize(build_index(embeddings)), query_vectors, NUM_NEIGHBOURS
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level tokens, flagging those over 1024 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_TOKENIZER)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs that share 85% of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=85))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        score_toxicity(docs, train_toxicity_model(spark, data_dir)), TOXICITY_THRESHOLD
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the quality classifier on the labelled documents in a data directory."""
    labels = select_training_labels(read_table(spark, data_dir, "labels"), "quality")
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in a data directory."""
    labels = select_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
