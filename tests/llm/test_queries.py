"""Test the built-in queries on the shared tables against Python reference implementations."""

import zlib
from hashlib import sha256

import pandas as pd
import pytest

from tests.llm import test_near_duplicates, test_neighbours
from tests.llm.test_tokenizing import reference_token_ids, tools
from tests.support import assert_rows, data_dir
from tillhouse.cli import run_query
from tillhouse.llm import queries
from tillhouse.llm.__main__ import QUERIES


def table(name: str, scale_factor: str = "sf0.001") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir(scale_factor)}/{name}.parquet")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return table("documents").set_index("doc_id")["text"].to_dict()


def encode_by_doc_id(
    tokenizer_name: str, texts: dict[int, str]
) -> dict[int, list[int]]:
    return dict(zip(texts, reference_token_ids(tokenizer_name, list(texts.values()))))


def test_bpe_round_trip(spark, texts):
    tokenizer = tools(queries.WORD_TOKENIZER)[0]
    expected = [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in encode_by_doc_id(queries.WORD_TOKENIZER, texts).items()
    ]
    assert_rows(queries.bpe_round_trip(spark, data_dir("sf0.001")), expected)


def test_token_counts(spark, texts):
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in encode_by_doc_id(queries.BYTE_TOKENIZER, texts).items()
    ]
    assert_rows(queries.token_counts(spark, data_dir("sf0.001")), expected)


def test_cli_writes_full_result(spark, texts, tmp_path):
    args = [
        "token_counts",
        "--data",
        data_dir("sf0.001"),
        "--save-to",
        str(tmp_path / "out"),
    ]
    assert run_query(QUERIES, args) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(texts)


def test_packed_pieces(spark, texts):
    ids_by_doc = {
        doc_id: [*ids, 1]
        for doc_id, ids in encode_by_doc_id(queries.BYTE_TOKENIZER, texts).items()
    }
    pieces = queries.packed_pieces(spark, data_dir("sf0.001")).collect()
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(i.to_bytes(4, "little") for i in expected_ids)
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})


def test_document_shards(spark, texts):
    expected = [(doc_id, "s", 0, len(text.encode())) for doc_id, text in texts.items()]
    assert_rows(queries.document_shards(spark, data_dir("sf0.001")), expected)


def test_near_duplicate_groups(spark, texts):
    expected = test_near_duplicates.brute_force_near_duplicates(
        list(texts.items()), test_near_duplicates.STRICT_SIMILARITY
    )
    assert_rows(queries.near_duplicate_groups(spark, data_dir("sf0.001")), expected)


def test_nearest_neighbours(spark):
    embeddings_pdf = table("embeddings", "sf0.1")
    vectors = {
        i: vector.astype(float)
        for i, vector in zip(embeddings_pdf.vec_id.tolist(), embeddings_pdf.embedding)
    }
    expected = test_neighbours.brute_force_neighbours(
        vectors, [i for i in vectors if i % 20 == 0], 20
    )
    actual = queries.nearest_neighbours(spark, data_dir("sf0.1")).collect()
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(actual) == len(expected) and len(hits) > 0.95 * len(expected)


@pytest.mark.parametrize(
    "query, label, rare, least",
    [
        (queries.quality_scores, "quality", 0, 0.95),
        (queries.toxicity_scores, "toxic", 1, 0.85),
    ],
)
def test_classifier_precision_and_recall_on_held_out_labels(
    spark, query, label, rare, least
):
    scored_pdf = query(spark, data_dir("sf0.1")).toPandas()
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in scored_pdf.doc_id
    ]
    assert (
        len(scored_pdf) == len(table("documents", "sf0.1"))
        and scored_pdf.score.between(0, 1).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(table("labels", "sf0.1"))
    actual_positive = held_out_pdf[label] == rare
    predicted_positive = held_out_pdf.predicted == rare
    assert (
        predicted_positive[actual_positive].mean() > least
        and actual_positive[predicted_positive].mean() > least
    )
