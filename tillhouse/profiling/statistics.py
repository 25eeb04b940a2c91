"""Correlation matrices and normality tests for the imputed numeric columns."""

from collections.abc import Mapping
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, corr, exp, try_divide, when

from tillhouse.functions.columns import column, stack
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.operators.quantiles import Frequencies
from tillhouse.operators.sampling import sample_exact
from tillhouse.profiling.impute import fill_missing_values
from tillhouse.profiling.numeric import NumericProfile
from tillhouse.profiling.shapiro import MAX_SAMPLE_SIZE, shapiro_wilk
from tillhouse.session import create_small_df

MIN_P_VALUE = 1e-300


def correlation_matrix(frame: DataFrame, profile: NumericProfile) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair; null if either is constant."""
    medians = profile.medians()
    centred_columns = {name: column(name) - medians[name] for name in profile.varying()}
    return _compute_correlations(
        fill_missing_values(frame, medians, {}), centred_columns, profile
    )


def rank_correlation_matrix(frame: DataFrame, profile: NumericProfile) -> DataFrame:
    """Compute the Spearman correlation of each ordered column pair.

    Ranks are robust to outliers such as bulk orders. Ties get their average rank. Only distinct
    values are ranked, and the ranks are then joined back to the rows.
    """
    aliases = {name: f"value_{index}" for index, name in enumerate(profile.varying())}
    imputed_df = fill_missing_values(frame, profile.medians(), {})
    wide_df = imputed_df.select(
        *[column(name).alias(key) for name, key in aliases.items()]
    )
    long_df = wide_df.select(
        stack({key: col(key) for key in aliases.values()}, "key", "value", "double")
    )
    mean_rank = col("reached") - (col("weight") - 1) / 2
    cumulative_df = Frequencies.of(long_df, ["key"], "value").cumulative()
    ranks = Lookup.of(cumulative_df.select("key", "value", mean_rank.alias("rank")))
    ranked_df = wide_df
    for key in aliases.values():
        lookup = (
            ranks.where(col("key") == key)
            .select("value", "rank")
            .named(key, f"{key}_rank")
        )
        ranked_df = lookup_join(ranked_df, lookup, [key], keys_from=wide_df)
    rank_columns = {name: col(f"{key}_rank") for name, key in aliases.items()}
    return _compute_correlations(ranked_df, rank_columns, profile)


def jarque_bera(profile: NumericProfile) -> DataFrame:
    """Run the Jarque-Bera normality test on each full column using skewness and excess kurtosis."""
    skewness = try_divide("m3", col("m2") ** 1.5)
    kurtosis = try_divide("m4", col("m2") ** 2) - 3
    statistic = col("n") / 6 * (skewness**2 + kurtosis**2 / 4)
    p_value = exp(-statistic / 2)
    return profile.moments(filled=True).select(
        "column_name",
        col("n").alias("value_count"),
        skewness.alias("skewness"),
        kurtosis.alias("excess_kurtosis"),
        statistic.alias("statistic"),
        when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value).alias("p_value"),
    )


def shapiro_wilk_test(
    frame: DataFrame, profile: NumericProfile, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Run the Shapiro-Wilk test on each column and return the result with its sorted sample.

    The test is only defined for small samples, so it runs on a uniform sample of all rows.
    """
    if sample_size > MAX_SAMPLE_SIZE:
        raise ValueError(
            f"The Shapiro-Wilk test takes at most {MAX_SAMPLE_SIZE} values"
        )
    numeric_df = fill_missing_values(frame, profile.medians(), {}).select(
        *map(column, profile.landmarks)
    )
    sampled_rows = sample_exact(
        numeric_df, sample_size, seed, profile.row_count
    ).collect()
    samples = {
        name: sorted(row[name] for row in sampled_rows) for name in profile.landmarks
    }
    return create_small_df(
        profile.spark,
        [
            (name, len(values), values, *shapiro_wilk(values))
            for name, values in samples.items()
        ],
        "column_name string, sample_size int, sample_values array<double>, statistic double, "
        "p_value double",
    )


def _compute_correlations(
    df: DataFrame, columns: Mapping[str, Column], profile: NumericProfile
) -> DataFrame:
    """Build the long-format correlation matrix in one aggregation over non-constant `columns`."""
    correlations = {(name, name): 1.0 for name in columns}
    if pairs := list(combinations(columns, 2)):
        coefficients = df.agg(
            *[corr(columns[x], columns[y]) for x, y in pairs]
        ).collect()[0]
        for (x, y), value in zip(pairs, coefficients):
            correlations[x, y] = correlations[y, x] = min(max(value, -1.0), 1.0)
    return create_small_df(
        profile.spark,
        [
            (*pair, correlations.get(pair), profile.row_count)
            for pair in product(profile.landmarks, repeat=2)
        ],
        "column_x string, column_y string, correlation double, row_count long",
    )
