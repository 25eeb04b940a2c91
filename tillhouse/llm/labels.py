"""Join labels and other small per-document metadata to texts, avoiding a shuffle of the texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from tillhouse.llm.columns import sanitized_text
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.settings import get_broadcast_threshold

# The alternative is a shuffle of the whole corpus, so a larger broadcast than usual pays off.
_BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def join_to_texts(
    docs: DataFrame, lookup: Lookup, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join on `key`, broadcasting lookups of up to 32 MB and otherwise using `lookup_join`."""
    if (
        0 < get_broadcast_threshold(docs.sparkSession)
        and lookup.size_in_bytes <= _BROADCAST_THRESHOLD_BYTES
    ):
        return docs.join(broadcast(lookup.frame), key, how)
    return lookup_join(docs, lookup, [key], how)


def is_held_out() -> Column:
    """Return whether a doc_id is in the 25% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select doc_id and `label_col`, aliased as `label`, from the rows outside the holdout set."""
    return labels.where(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def select_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int | None = None
) -> DataFrame:
    """Return doc_id, text and label for documents labelled 0 or 1, up to `max_docs` if given.

    Ids with conflicting labels are dropped. Sampling is deterministic, based on a hash of doc_id.
    """
    valid_labels = (
        labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where(col("label").isin(0, 1))
        .withColumn("label", col("label").cast("int"))
    )
    if max_docs is not None:
        valid_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_docs)
    texts = docs.select("doc_id", "text")
    return join_to_texts(texts, Lookup.of(valid_labels), "inner").withColumn(
        "text", sanitized_text()
    )
