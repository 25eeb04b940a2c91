"""Synthetic training samples for the secret scanner, for users without labelled data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    crc32,
    elt,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sha1,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tillhouse.llm.columns import sanitized_text
from tillhouse.llm.labels import join_to_texts
from tillhouse.operators.joins import Lookup

_THREE_WORDS_PATTERN = r"(?<!\S)[A-Za-z]+ [A-Za-z]+ [A-Za-z]+(?![A-Za-z0-9])"


def build_labelled_samples(
    docs: DataFrame, max_docs: int = 500, num_secrets: int = 20_000
) -> DataFrame:
    """Generate `sample` and `is_secret` rows from corpus-based identifiers and synthetic secrets.

    Identifiers come from a hash sample of at most `max_docs` documents, so that the model learns
    that long words in the corpus's languages are not secrets. Secrets are hashes in common encodings.
    """
    sampled_ids = docs.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_docs)
    sampled_docs = join_to_texts(
        docs.select("doc_id", "text"), Lookup.of(sampled_ids), "left_semi"
    )
    matches = regexp_extract_all(sanitized_text(), lit(_THREE_WORDS_PATTERN), 0)
    phrases = sampled_docs.select(explode(matches).alias("seed")).distinct()
    secret_seeds = docs.sparkSession.range(num_secrets).select(
        col("id").cast("string").alias("seed")
    )
    negatives = phrases.select(
        _choose_variant(_build_identifier_variants()), lit(False).alias("is_secret")
    )
    return negatives.union(
        secret_seeds.select(_choose_variant(_build_secret_variants()), lit(True))
    )


def _build_identifier_variants() -> list[Column]:
    words = lower("seed")
    checksum = crc32(col("seed").cast("binary"))

    def join_words(text: Column, separator: str = "") -> Column:
        return replace(text, lit(" "), lit(separator))

    return [
        join_words(words),
        join_words(upper(words)),
        join_words(initcap(words)),
        join_words(upper(words), "_"),
        join_words(concat_ws(" ", words, checksum % 100), "_"),
        join_words(concat_ws(" ", words, checksum % 10_000, checksum % 13), "-"),
        join_words(concat_ws(" ", words, checksum), "/"),
        concat(join_words(initcap(words)), lit("----"), join_words(words, "__")),
    ]


def _build_secret_variants() -> list[Column]:
    digest = sha1("seed")
    base64 = replace(F.base64(unhex(digest)), lit("="))
    alphanumeric = translate(base64, "+/", "")
    case_variants = [
        to_case(secret)
        for secret in (digest, alphanumeric)
        for to_case in (lower, upper)
    ]
    return [base64, translate(base64, "+/", "-_"), alphanumeric, *case_variants]


def _choose_variant(variants: list[Column]) -> Column:
    return elt(pmod(F.hash("seed"), lit(len(variants))) + 1, *variants).alias("sample")
