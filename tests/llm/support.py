"""Small test corpora and DataFrame helpers. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_physical_plan
from tillhouse.session import create_small_df

_SYLLABLES = "ka lo mi ren su tha ve on dor pel an ist qui bo ste ny".split()
_COMMON_WORDS = "the of and to in is it".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)

    def generate_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else rare_word

    return [generate_word() for _ in range(count)]


def prose(lines: int, seed: int) -> str:
    """Generate synthetic text with one sentence per line."""
    sentences = (
        " ".join(words(12, seed * 100_003 + line_index)) for line_index in range(lines)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


LONG_TEXT = prose(4000, seed=-1)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, "One"),
    (None, prose(2, seed=-2)),
    (5, prose(3, seed=-3)),
    (5, prose(3, seed=-3)),
    (-6, "Ünïcödé 中文 😀 ΟΔΟΣ İ é \x00"),
    (2**62, LONG_TEXT),
]


def create_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, list(rows), "doc_id long, text string")


def create_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, list(rows), "doc_id long, label int")


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add columns set to 'clash' whose names collide with output and intermediate columns."""
    return docs.withColumns(
        dict.fromkeys([*column_names, "_fields", "odd.name"], lit("clash"))
    )


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect one column as a list. Assumes df was built from a list without a shuffle."""
    return df.select(column_name).toArrow()[0].to_pylist()


def assert_native_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(
        node in plan for node in ("Python", "Pandas", "Arrow", "Cartesian", "RDD")
    )
