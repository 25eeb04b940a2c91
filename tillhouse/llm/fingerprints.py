"""Document fingerprints as invertible Bloom lookup tables, using only built-in Spark functions.

Each paragraph digest is added to three cells. A cell holds a count, an XOR of digests and an XOR of
their checksums. Subtracting two sketches cancels all shared paragraphs. A digest can be recovered
from a pure cell (one with a single digest), and removing it from its other cells can make those
pure too ("peeling"; Eppstein et al., "What's the difference?", 2011). If peeling fails, it is
retried with larger sketches.

Sketches store only non-empty cells, so cost scales with paragraph count rather than table size.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.columns import unique_column_name, sanitized_text, with_struct_fields

# Cells per hash function in a stored sketch; enough to decode about 20 differing paragraphs.
SKETCH_WIDTH = 12

_NUM_HASHES = 3
_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 12
_MAX_PEELING_ROUNDS = 24
# A paragraph ends at a line break or at the first sentence end after 200 characters, so text
# without line breaks is still split into multiple paragraphs.
_PARAGRAPH_PATTERN = r"[^\r\n]{1,200}[^\r\n.!?]*[.!?]*"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` of each full `text`, preserving all rows and other columns."""
    return docs.withColumn("fingerprint", fingerprint(sanitized_text()))


def compare_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the `compare_fingerprints` fields for each doc_id in both fingerprinted tables.

    Null ids never match. Duplicate ids are resolved by taking the minimum fingerprint.
    """
    old_fingerprints = old_df.groupBy("doc_id").agg(F.min("fingerprint").alias("old"))
    new_fingerprints = new_df.groupBy("doc_id").agg(F.min("fingerprint").alias("new"))
    changes = compare_fingerprints(col("old"), col("new"))
    return with_struct_fields(
        old_fingerprints.join(new_fingerprints, "doc_id"), changes
    ).drop("old", "new")


def compare_texts(docs: DataFrame, versions: Mapping[str, str]) -> DataFrame:
    """Compare each `text` with other versions of it in the same row.

    `versions` maps version names to column names. Adds the text's `fingerprint` as a string, plus
    `<name>_fingerprint` and the similarity `near_<name>` for each version. Null texts are treated
    as empty. All rows and other columns are preserved.
    """
    base_col = unique_column_name(docs, "_own")
    version_cols = {name: unique_column_name(docs, f"_of_{name}") for name in versions}
    texts = {base_col: sanitized_text()} | {
        version_cols[name]: col(text) for name, text in versions.items()
    }
    results = {"fingerprint": format_sketch(col(base_col))}
    for name, temp_col in version_cols.items():
        results[f"{name}_fingerprint"] = format_sketch(col(temp_col))
        results[f"near_{name}"] = compare_fingerprints(col(base_col), col(temp_col))[
            "likeness"
        ]
    fingerprinted_df = docs.withColumns(
        {temp_col: fingerprint(text) for temp_col, text in texts.items()}
    )
    return fingerprinted_df.withColumns(results).drop(*texts)


def split_paragraphs(text: Column) -> Column:
    """Split text into paragraphs, in order. Null or empty text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_PARAGRAPH_PATTERN), 0)


def digest(paragraph: Column) -> Column:
    """Return a positive 62-bit hash. The sign is reserved to mark the paragraph's version."""
    return shiftrightunsigned(xxhash64(paragraph), 2) + 1


def fingerprint(text: Column) -> Column:
    """Return a `sketch` of the distinct paragraphs, and their `digests` for building larger ones."""
    return _let(
        array_distinct(transform(split_paragraphs(text), digest)),
        lambda digests: struct(
            _sum_cell_entries(_build_cell_entries(digests, lit(SKETCH_WIDTH))).alias(
                "sketch"
            ),
            digests.alias("digests"),
        ),
    )


def format_sketch(fingerprint_col: Column) -> Column:
    """Format a fingerprint's sketch as a string, with each cell's four fields in hexadecimal."""
    fields = ("place", "count", "digests", "checksums")
    cells = transform(
        fingerprint_col["sketch"],
        lambda cell: concat_ws(":", *[F.hex(cell[f]) for f in fields]),
    )
    return array_join(cells, ",")


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Return a struct describing the differences between two fingerprints.

    It contains the digests of the `removed` and `added` paragraphs, the number of `cells` needed to
    decode them, and `likeness`: the Jaccard similarity of the paragraph sets (1 if both are empty).
    """

    def subtract_sketches(width: Column) -> Column:
        stored_cells = concat(old["sketch"], transform(new["sketch"], _negate_cell))
        signed_digests = concat(old["digests"], transform(new["digests"], lambda x: -x))
        return _sum_cell_entries(
            when(width == SKETCH_WIDTH, stored_cells).otherwise(
                _build_cell_entries(signed_digests, width)
            )
        )

    def try_decode(acc: Column, width: Column) -> Column:
        peeled = acc["peeled"]
        return when(peeled.isNotNull(), acc).otherwise(
            struct(
                _peel_sketch(subtract_sketches(width), width).alias("peeled"),
                width.alias("width"),
            )
        )

    def build_result(acc: Column) -> Column:
        removed = F.filter(acc["peeled"], lambda x: x > 0)
        added = transform(F.filter(acc["peeled"], lambda x: x < 0), lambda x: -x)
        old_count = size(old["digests"])
        similarity = try_divide(old_count - size(removed), old_count + size(added))
        return struct(
            sort_array(removed).alias("removed"),
            sort_array(added).alias("added"),
            (_NUM_HASHES * acc["width"]).alias("cells"),
            when(size(acc["peeled"]) == 0, 1.0).otherwise(similarity).alias("likeness"),
        )

    initial_state = struct(
        lit(None).cast("array<long>").alias("peeled"), lit(0).alias("width")
    )
    widths = lit(
        [SKETCH_WIDTH * _GROWTH_FACTOR**attempt for attempt in range(_MAX_ATTEMPTS)]
    )
    return aggregate(widths, initial_state, try_decode, build_result)


def _peel_sketch(cells: Column, width: Column) -> Column:
    """Decode a sketch difference into signed digests, or return null if peeling fails."""

    def make_state(remaining: Column, decoded: Column, is_active: Column) -> Column:
        return struct(
            remaining.alias("left"), decoded.alias("found"), is_active.alias("going")
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksums"] == xxhash64(cell["digests"])
        )

    def peel(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            negated_entries = _build_cell_entries(
                transform(pure_digests, lambda x: -x), width
            )
            remaining = _sum_cell_entries(concat(state["left"], negated_entries))
            next_state = make_state(
                remaining, concat(state["found"], pure_digests), lit(True)
            )
            return when(size(pure_digests) > 0, next_state).otherwise(
                state.withField("going", lit(False))
            )

        signed_digests = transform(
            F.filter(state["left"], is_pure), lambda c: c["count"] * c["digests"]
        )
        return when(
            state["going"], _let(array_distinct(signed_digests), remove_digests)
        ).otherwise(state)

    return aggregate(
        sequence(lit(1), lit(_MAX_PEELING_ROUNDS)),
        make_state(cells, array().cast("array<long>"), lit(True)),
        peel,
        lambda state: when(size(state["left"]) == 0, state["found"]),
    )


def _build_cell_entries(signed_digests: Column, width: Column) -> Column:
    """Build one cell entry per digest and hash function. Negative digests represent removals."""

    def build_entries(signed_digest: Column) -> Column:
        value = F.abs(signed_digest)
        count = when(signed_digest > 0, 1).otherwise(-1)
        indices = [
            pmod(xxhash64(value, width + i), width) + i * width
            for i in range(_NUM_HASHES)
        ]
        return array(
            *[_make_cell(index, count, value, xxhash64(value)) for index in indices]
        )

    return flatten(transform(signed_digests, build_entries))


def _sum_cell_entries(entries: Column) -> Column:
    """Sum entries by cell index and drop the cells that cancel out."""

    def sum_by_index(sorted_entries: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return (i == 0) | ~get(sorted_entries, i)["place"].eqNullSafe(
                sorted_entries[i - 1]["place"]
            )

        def sum_groups(starts: Column) -> Column:
            def sum_group(start: Column, group_index: Column) -> Column:
                remaining = F.slice(
                    sorted_entries, start + 2, starts[group_index + 1] - start - 1
                )
                return aggregate(remaining, sorted_entries[start], _add_cells)

            return transform(F.slice(starts, 1, size(starts) - 1), sum_group)

        return _let(
            F.filter(sequence(lit(0), size(sorted_entries)), is_boundary), sum_groups
        )

    summed = _let(sort_array(entries), sum_by_index)
    return F.filter(
        summed, lambda cell: (cell["checksums"] != 0) | (cell["count"] != 0)
    )


def _make_cell(
    index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    fields = {
        "place": index,
        "count": count,
        "digests": digests,
        "checksums": checksums,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _add_cells(one: Column, other: Column) -> Column:
    digests, checksums = (
        one[name].bitwiseXOR(other[name]) for name in ("digests", "checksums")
    )
    return _make_cell(one["place"], one["count"] + other["count"], digests, checksums)


def _negate_cell(cell: Column) -> Column:
    return _make_cell(cell["place"], -cell["count"], cell["digests"], cell["checksums"])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body`, evaluating `value` once; Spark has no subexpression elimination in lambdas."""
    return transform(array(value), body)[0]
