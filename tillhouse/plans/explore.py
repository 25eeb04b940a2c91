"""End-to-end exploratory data analysis job for any table."""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.columns import column, float_columns
from tillhouse.functions.numbers import finite
from tillhouse.profiling import categories, distributions, overview, statistics
from tillhouse.profiling.impute import fill_missing_values
from tillhouse.profiling.numeric import NumericProfile
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.tables import store

_SUMMARY_SCHEMA = (
    "column_name string, missing_count long, distinct_count long, fill_number double, "
    "fill_text string, mean_value double, std_value double, outlier_count long, "
    "quantity_correlation double"
)
# Strings, plus numeric types whose values stay distinct when the numeric profile casts to double.
_COUNTED_TYPES = {"string", "tinyint", "smallint", "int", "float", "double"}


def explore(frame: DataFrame, report_path: str, target: str = "quantity") -> DataFrame:
    """Profile a table, impute missing values, and analyze distributions, correlation and normality.

    Each analysis is written as a Parquet table under `report_path`. Returns a summary with one row
    per column, including each numeric column's correlation with `target`. Infinite values are
    treated as missing throughout, like null and NaN.
    """
    spark = frame.sparkSession
    frame = frame.withColumns(
        {name: finite(column(name)) for name in float_columns(frame)}
    )

    def run_and_save(name: str, analysis_fn, *args) -> DataFrame:
        return store(analysis_fn(*args), f"{report_path}/{name}")

    profile, overview_df, counts_df, _ = run_concurrently(
        spark,
        partial(NumericProfile.of, frame),
        partial(run_and_save, "overview", overview.dataset_overview, frame),
        partial(run_and_save, "value_counts", categories.value_counts, frame),
        partial(run_and_save, "duplicate_rows", overview.duplicate_rows, frame),
    )
    modes = categories.get_modes(counts_df)
    imputed_df = fill_missing_values(frame, profile.medians(), modes)
    moments, duplicates_df, boxplots_df, correlations_df, *_ = run_concurrently(
        spark,
        lambda: profile.moments(filled=True).collect(),
        partial(
            run_and_save,
            "duplicates_by_column",
            _count_duplicates,
            frame,
            overview_df,
            counts_df,
            profile,
        ),
        partial(run_and_save, "boxplots", distributions.boxplot_stats, profile),
        partial(
            run_and_save,
            "correlations",
            statistics.correlation_matrix,
            imputed_df,
            profile,
        ),
        partial(run_and_save, "numeric_summary", distributions.describe, profile),
        partial(run_and_save, "histograms", distributions.auto_histograms, profile),
        partial(run_and_save, "jarque_bera", statistics.jarque_bera, profile),
        partial(
            run_and_save,
            "shapiro_wilk",
            statistics.shapiro_wilk_test,
            imputed_df,
            profile,
        ),
    )

    missing_counts = _collect_by_column(
        overview_df.select("column_name", "missing_count")
    )
    distinct_counts = _collect_by_column(
        duplicates_df.select("column_name", "distinct_count")
    )
    outlier_counts = _collect_by_column(
        boxplots_df.select(
            "column_name", boxplots_df.outliers_low + boxplots_df.outliers_high
        )
    )
    target_correlations = {
        x: r for x, y, r, _ in correlations_df.collect() if y.lower() == target.lower()
    }
    means = {row.column_name: row.mean_value for row in moments}
    stddevs = {row.column_name: row.std_value for row in moments}
    metrics = [
        missing_counts,
        distinct_counts,
        profile.medians(),
        modes,
        means,
        stddevs,
        outlier_counts,
        target_correlations,
    ]
    rows = [(name, *(metric.get(name) for metric in metrics)) for name in frame.columns]
    summary_df = create_small_df(spark, rows, _SUMMARY_SCHEMA)
    return summary_df.withColumnRenamed(
        "quantity_correlation", f"{target.lower()}_correlation"
    )


def _count_duplicates(
    frame: DataFrame, shape: DataFrame, counts: DataFrame, profile: NumericProfile
) -> DataFrame:
    """Count duplicates per column, rescanning only columns without reusable value counts."""
    counted_cols = [name for name, dtype in frame.dtypes if dtype in _COUNTED_TYPES]
    uncounted_df = frame.select(
        [column(name) for name in frame.columns if name not in counted_cols]
    )
    values_df = counts.select("column_name").union(
        profile.frequencies.select("column_name")
    )
    duplicates_df = overview.duplicates_from_counts(
        shape.where(shape.column_name.isin(counted_cols)), values_df
    )
    return duplicates_df.union(overview.duplicates_by_column(uncounted_df))


def _collect_by_column(metrics_df: DataFrame) -> dict:
    """Collect (column name, metric) rows into a dict. Expects at most one row per column."""
    return dict(map(tuple, metrics_df.collect()))
