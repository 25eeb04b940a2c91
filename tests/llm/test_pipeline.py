"""End-to-end tests for the corpus pipeline stages. The insult and credential are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_docs_df,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_quality import junk
from tillhouse.llm.labels import is_held_out
from tillhouse.llm.queries import BYTE_TOKENIZER
from tillhouse.llm.vocabulary import get_tokenizer_path
from tillhouse.session import create_small_df
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import store, get_table_path

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def add_insults(text: str) -> str:
    return text.replace(".", " grobnik.")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a labelled corpus and return its directory.

    Held-out labels are deliberately flipped and must not affect training.
    """
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [junk(4, i) if i % 5 == 0 else prose(2 + i % 4, i) for i in range(400)]
    texts = [add_insults(text) if i % 5 == 1 else text for i, text in enumerate(texts)]
    store(create_docs_df(spark, enumerate(texts)), get_table_path(path, "documents"))
    labels_df = create_small_df(
        spark,
        [(i, int(i % 5 != 0), int(i % 5 == 1)) for i in range(400)],
        LABELS_SCHEMA,
    )
    flipped_labels = {
        name: col(name).bitwiseXOR(is_held_out().cast("int"))
        for name in ("quality", "toxic")
    }
    store(labels_df.withColumns(flipped_labels), get_table_path(path, "labels"))
    return path


def test_each_stage_processes_previous_stage_output(spark, folder):
    original = prose(20, 900)
    text_with_secret = f"{prose(6, 901)} Use password=hunter2hunter2 there."
    injected_rows = [
        (10, junk(5, 902)),
        (11, add_insults(prose(5, 903))),
        (12, original),
        (14, text_with_secret),
    ]
    rows = [
        *EDGE_CASE_DOCS[:3],
        *EDGE_CASE_DOCS[4:7],
        EDGE_CASE_DOCS[-1],
        *injected_rows,
        (13, f"{original} The end."),
    ]
    docs = create_docs_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs = with_conflicting_columns(docs, "score", "row", "kept", "spans", "label")
    high_quality_ids = [None, 5, 5, 11, 12, 13, 14, 2**62]
    non_toxic_ids = [None, 5, 5, 12, 13, 14, 2**62]
    deduplicated_ids = [None, 5, 12, 14, 2**62]

    input_dtypes = docs.dtypes
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(
        cleaning_stages,
        [high_quality_ids, non_toxic_ids, deduplicated_ids, deduplicated_ids],
        strict=True,
    ):
        docs = materialize(stage(spark, docs, folder))
        output_rows = docs.orderBy("doc_id").collect()
        assert [
            row.doc_id for row in output_rows
        ] == expected_ids and docs.dtypes == input_dtypes, name
        assert all(
            row.n_chars == len(row.text) and set(row[3:]) == {"clash"}
            for row in output_rows
        ), name

    pieces = (
        packing_stage(spark, docs, folder)
        .where("doc_id = 14")
        .orderBy("start")
        .collect()
    )
    *ids, end_id = np.frombuffer(
        b"".join(piece.tokens for piece in pieces), "<u4"
    ).tolist()
    decoded_text = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER)).decode(ids)
    assert (decoded_text, end_id) == (
        text_with_secret.replace("hunter2hunter2", "[REDACTED]"),
        1,
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    store(create_docs_df(spark, []), get_table_path(str(tmp_path), "documents"))
    store(
        create_small_df(spark, [], LABELS_SCHEMA),
        get_table_path(str(tmp_path), "labels"),
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
