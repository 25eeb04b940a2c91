"""Test that sketch peeling recovers exactly the changed paragraphs, for diffs of any size."""

from pyspark.sql.functions import col, lit, sort_array, transform

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_native_plan,
    create_docs_df,
    collect_column,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows
from tillhouse.llm.fingerprints import (
    SKETCH_WIDTH,
    compare_fingerprints,
    compare_texts,
    compare_versions,
    digest,
    fingerprint,
    fingerprint_documents,
    split_paragraphs,
    format_sketch,
)
from tillhouse.session import create_small_df


def test_recovers_digests_of_changed_lines(spark):
    cases = [(30, 0, 0), (0, 1, 0), (0, 0, 1), (3000, 2, 1), (5, 40, 30), (0, 900, 700)]
    cases += [(seed, seed % 17, seed % 13) for seed in range(1, 60)]
    rows = []
    for seed, line_counts in enumerate(cases):
        shared_lines, removed_lines, added_lines = (
            prose(n, 3 * seed + i).splitlines() for i, n in enumerate(line_counts)
        )
        rows.append(
            (
                "\n".join(shared_lines + removed_lines + removed_lines),
                "\n\n".join(added_lines + shared_lines),
                removed_lines,
                added_lines,
            )
        )
    schema = "old string, new string, gone array<string>, come array<string>"
    comparison_df = create_small_df(spark, rows, schema).select(
        compare_fingerprints(fingerprint(col("old")), fingerprint(col("new"))),
        *[
            sort_array(transform(column_name, digest))
            for column_name in ("gone", "come")
        ],
    )
    assert_native_plan(comparison_df)
    results = comparison_df.collect()
    for line_counts, (diff, expected_removed, expected_added) in zip(cases, results):
        assert (diff.removed, diff.added) == (expected_removed, expected_added)
        assert diff.likeness == line_counts[0] / sum(line_counts)
    small_diff = results[3][0]
    large_diff = results[5][0]
    assert small_diff.cells == 3 * SKETCH_WIDTH and 1600 < large_diff.cells < 16_000


def test_splits_long_lines_at_sentence_boundaries(spark):
    sentence = "word " * 30 + "end."
    docs = create_docs_df(spark, [(1, f"Short. Too.\r\n{sentence * 5}")])
    expected = ["Short. Too.", sentence * 2, sentence * 2, sentence]
    assert docs.select(split_paragraphs(col("text"))).first()[0] == expected


def test_fingerprint_size_is_bounded_for_edge_case_rows(spark):
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS), "fingerprint")
    )
    assert_native_plan(fingerprints_df)
    sketches = collect_column(
        fingerprints_df.select(format_sketch(col("fingerprint")).alias("shown")),
        "shown",
    )
    assert sketches[0] == sketches[1] == "" and sketches[5] == sketches[6]
    assert len(set(sketches)) == len(sketches) - 2
    assert max(sketch.count(",") for sketch in sketches) == 3 * SKETCH_WIDTH - 1


def test_compare_versions_joins_on_doc_id(spark):
    old_df = fingerprint_documents(create_docs_df(spark, EDGE_CASE_DOCS))
    updated_rows = [
        (1, ""),
        (2, "New"),
        (4, "One\nTwo"),
        (None, ""),
        *EDGE_CASE_DOCS[5:7],
        (99, "Unmatched"),
    ]
    new_df = fingerprint_documents(create_docs_df(spark, updated_rows))
    comparison_df = compare_versions(old_df, new_df).select("doc_id", "likeness")
    assert_rows(comparison_df, [(1, 1.0), (2, 0.0), (4, 0.5), (5, 1.0)])
    assert compare_versions(
        old_df, fingerprint_documents(create_docs_df(spark, []))
    ).isEmpty()


def test_compares_text_columns_within_row(spark):
    docs = with_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_DOCS[:4]), "_own", "near_draft"
    )
    comparison_df = compare_texts(
        docs.withColumn("draft", lit("One\nTwo")), {"draft": "draft"}
    )
    assert collect_column(comparison_df, "near_draft") == [0, 0, 0, 0.5]
    assert set(collect_column(comparison_df, "_own")) == {"clash"}
