"""Profiling queries for the spreadsheet (`sheet_rows`) and bronze table (`invoice_lines`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.sampling import sample_exact
from tillhouse.profiling import (
    categories,
    distributions,
    impute,
    overview,
    sketches,
    statistics,
)
from tillhouse.profiling.drift import compute_distribution_drift
from tillhouse.profiling.numeric import NumericProfile
from tillhouse.session import union_all
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table

# Sample sizes for statistical tests and for plots, and the bin count of the quantity histogram.
SAMPLE_SIZES = (1000, 100_000)
QUANTITY_BINS = 30


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spreadsheet's shape, column types and missing value counts."""
    return overview.dataset_overview(_read_sheet(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spreadsheet rows per combination of missing columns."""
    return overview.count_missing_patterns(_read_sheet(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the spreadsheet."""
    return overview.duplicate_rows(_read_sheet(spark, data_dir))


def duplicates_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and duplicate values per column to find candidate keys and categoricals."""
    return overview.duplicates_by_column(_read_sheet(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles of each numeric column."""
    return distributions.describe(NumericProfile.of(_read_sheet(spark, data_dir)))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency table of each text column."""
    return categories.value_counts(_read_sheet(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each text column."""
    return categories.top_values(_read_sheet(spark, data_dir))


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the spreadsheet with medians and modes, write the result as CSV and return it."""
    imputed_df = impute.impute(_read_sheet(spark, data_dir))
    write_csv(imputed_df, f"{new_scratch_path(spark, 'export')}/cleaned")
    return imputed_df


def impute_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bronze descriptions and prices from other lines of the same product."""
    return impute.impute_by_product(_read_bronze(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw uniform samples of exactly 1,000 and 100,000 spreadsheet rows."""
    sheet_df = _read_sheet(spark, data_dir)
    row_count = sheet_df.count()
    return union_all(
        sample_exact(sheet_df, size, size, row_count).select(
            lit(size).alias("sample_size"), "*"
        )
        for size in SAMPLE_SIZES
    )


def histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each imputed numeric column, choosing the bin count from the data."""
    return distributions.auto_histograms(
        NumericProfile.of(_read_sheet(spark, data_dir))
    )


def quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all line quantities with 30 equal-width bins."""
    profile = NumericProfile.of(_read_sheet(spark, data_dir), ["quantity"])
    histogram_df = distributions.compute_fixed_histograms(profile, QUANTITY_BINS)
    return histogram_df.select(
        col("bin_no").cast("int"), "bin_low", "bin_high", "row_count"
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, whiskers and outlier counts of each imputed numeric column."""
    return distributions.boxplot_stats(NumericProfile.of(_read_sheet(spark, data_dir)))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spreadsheet lines with values outside their column's IQR fences."""
    sheet_df = _read_sheet(spark, data_dir)
    return distributions.find_outlier_rows(
        sheet_df, NumericProfile.of(sheet_df), ["invoiceno", "stockcode"]
    )


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze lines whose price is an outlier for their product."""
    return distributions.find_price_outliers(_read_bronze(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of imputed numeric columns."""
    sheet_df = _read_sheet(spark, data_dir)
    return statistics.correlation_matrix(sheet_df, NumericProfile.of(sheet_df))


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of each pair of imputed numeric columns."""
    sheet_df = _read_sheet(spark, data_dir)
    return statistics.rank_correlation_matrix(sheet_df, NumericProfile.of(sheet_df))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quantity and price drift in the invoice feed relative to the bronze table."""
    feed_df = read_table(spark, data_dir, "invoice_feed")
    return compute_distribution_drift(
        _read_bronze(spark, data_dir), feed_df, ["quantity", "unitprice"]
    )


def normality_shapiro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on 1,000 random values from each imputed numeric column."""
    sheet_df = _read_sheet(spark, data_dir)
    return statistics.shapiro_wilk_test(sheet_df, NumericProfile.of(sheet_df))


def normality_jarque_bera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Jarque-Bera test on all rows of each imputed numeric column."""
    return statistics.jarque_bera(NumericProfile.of(_read_sheet(spark, data_dir)))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each bronze column."""
    return sketches.approx_distinct_values(_read_bronze(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles, p1 and p99 of quantity, price and line amount per country."""
    quantity = col("quantity")
    price = col("unitprice")
    measures = {"quantity": quantity, "unitprice": price, "amount": quantity * price}
    bronze_df = _read_bronze(spark, data_dir)
    return sketches.approx_percentiles(
        bronze_df, ["country"], measures, (1, 25, 50, 75, 99)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products, descriptions, customers and countries in bronze."""
    columns = ["stockcode", "description", "customerid", "country"]
    return sketches.approx_frequent_values(_read_bronze(spark, data_dir), columns)


def _read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")
