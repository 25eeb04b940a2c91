"""Test encoding, decoding and token counting, using the tokenizers library as the reference."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_docs_df,
    collect_column,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tillhouse.errors import JobError
from tillhouse.llm import columns
from tillhouse.llm.bpe import Codec, decode, encode, round_trip
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.token_counts import TokenCounter, count_tokens
from tillhouse.llm.vocabulary import Vocabulary, get_tokenizer_path
from tillhouse.session import create_small_df

pytestmark = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])

EDGE_CASE_FRAGMENTS = [
    *(
        "'s",
        "'re",
        "'",
        "'l",
        "l",
        "S",
        "!",
        "12",
        "٣",
        "É",
        "é",
        "Σ",
        "İ",
        "中",
        "😀",
        "\x00",
    ),
    *(" ", "  ", "\n", "\r\n", "\xa0", "　", "\x1c", "\x85", "​", "—"),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "ab" * 70,
        "a" * 131,
    ),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
).map("".join)


@cache
def tools(name: str) -> tuple[Tokenizer, Codec, TokenCounter]:
    path = get_tokenizer_path(name)
    return Tokenizer.from_file(path), Codec.load(path), TokenCounter.load(path)


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    return [
        tools(name)[0].encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def write_modified_tokenizer(name: str, output_dir: Path, modify_spec) -> str:
    spec = json.loads(Path(get_tokenizer_path(name)).read_text())
    modify_spec(spec)
    (output_dir / name).write_text(json.dumps(spec))
    return str(output_dir / name)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_matches_reference_on_arbitrary_text(name, texts):
    tokenizer, codec, counter = tools(name)
    expected = reference_token_ids(name, texts)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(expected, False)
    assert counter.count(pa.array(texts))["n_tokens"].tolist() == list(
        map(len, expected)
    )


def test_matches_reference_on_characters_lowercased_in_python(name):
    texts = [
        f"a{chr(code_point)}e" for code_point in [*range(0x310), *range(0x2000, 0x2070)]
    ]
    assert tools(name)[1].encode(pa.array(texts)).to_pylist() == reference_token_ids(
        name, texts
    )


def test_splits_word_at_pairs_not_found_in_any_token(name):
    codec = tools(name)[1]
    symbols, offsets = codec.vocabulary.letters(pa.array([b"the\x01\x02the"]))
    assert codec.fragments(symbols, offsets).tolist() == [0, 3, 4, 5, 8]


def test_fast_path_excludes_tokens_unreachable_by_merges(name, tmp_path):
    def truncate_merges(spec: dict) -> None:
        del spec["model"]["merges"][500:]

    path = write_modified_tokenizer(name, tmp_path, truncate_merges)
    counter = TokenCounter.load(path)
    text = "information of the government"
    assert b"information" in counter.vocabulary.spellings.to_pylist()
    assert {b"in", b"information"} & set(counter.whole_tokens.to_pylist()) == {b"in"}
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False)
    assert counter.count(pa.array([text]))["n_tokens"].tolist() == [len(expected.ids)]


def test_rejects_unsupported_tokenizer(name, tmp_path):
    path = write_modified_tokenizer(
        name, tmp_path, lambda spec: spec.update(normalizer={"type": "NFKC"})
    )
    with pytest.raises(JobError, match="not supported"):
        Vocabulary.load(path)


def test_preserves_order_and_extra_columns_for_edge_case_rows(spark, name):
    rows = [*EDGE_CASE_DOCS, (7, "the" * 30_000)]
    docs = with_conflicting_columns(create_docs_df(spark, rows), "ids", "n_tokens")
    path = get_tokenizer_path(name)
    expected = reference_token_ids(name, [text for _, text in rows])
    result_df = count_tokens(round_trip(docs, path), path)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = result_df.toArrow().to_pydict()
    assert actual["ids"] == expected and actual["n_tokens"] == list(map(len, expected))
    assert actual["decoded"] == tools(name)[0].decode_batch(expected, False)
    assert actual["n_bytes"] == [len((text or "").encode()) for _, text in rows]
    assert actual["doc_id"] == [doc_id for doc_id, _ in rows]
    assert set(actual["_fields"] + actual["odd.name"]) == {"clash"}


def test_decode_skips_null_and_unknown_ids(spark, name):
    rows = [(None,), ([],), ([400, None, -1, 10**6, 160],)]
    decoded_df = decode(
        create_small_df(spark, rows, "ids array<int>"), get_tokenizer_path(name)
    )
    assert collect_column(decoded_df, "decoded") == [
        "",
        "",
        tools(name)[0].decode([400, 160], False),
    ]


def test_handles_empty_input_and_invalid_utf8(spark, name):
    path = get_tokenizer_path(name)
    assert (
        count_tokens(round_trip(create_docs_df(spark, []), path), path).collect() == []
    )
    # The text is deliberately invalid UTF-8.
    malformed_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert collect_column(encode(malformed_df, path), "ids") == reference_token_ids(
        name, ["a�b"]
    )


def test_slicing_does_not_split_or_drop_texts(name, monkeypatch):
    monkeypatch.setattr(columns, "SLICE_SIZE", 10)
    texts = ["", "short", "far longer than one slice", "", "a", "b"]
    encoded_batches = [
        tools(name)[1].encode(batch) for batch in columns.slices(pa.array(texts))
    ]
    assert len(encoded_batches) > 1 and pa.concat_arrays(
        encoded_batches
    ).to_pylist() == reference_token_ids(name, texts)
