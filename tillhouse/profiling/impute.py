"""Missing value imputation using column-level or per-product statistics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from tillhouse.functions.columns import column
from tillhouse.functions.numbers import finite, is_positive_finite, nan_to_null
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.ranking import mode_per_group
from tillhouse.profiling.categories import get_modes, count_text_values
from tillhouse.profiling.numeric import NumericProfile
from tillhouse.session import run_concurrently


def impute(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Impute numeric columns with their exact median and text columns with their mode.

    Defaults to all numeric and text columns. Pass `columns` to select a subset, e.g. to skip IDs.
    """
    selected_df = df if columns is None else df.select(*map(column, columns))
    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: NumericProfile.of(selected_df).medians(),
        lambda: get_modes(count_text_values(selected_df)),
    )
    return fill_missing_values(df, medians, modes)


def fill_missing_values(
    df: DataFrame,
    numeric_fills: Mapping[str, float | None],
    text_fills: Mapping[str, str],
) -> DataFrame:
    """Replace nulls, NaNs and infinities with the given values. Numeric columns become doubles."""
    imputed_cols = {
        name: coalesce(finite(column(name)), lit(value))
        for name, value in numeric_fills.items()
    }
    imputed_cols |= {
        name: coalesce(column(name), lit(value)) for name, value in text_fills.items()
    }
    return df.withColumns(imputed_cols)


def impute_by_product(lines_df: DataFrame) -> DataFrame:
    """Impute descriptions with the product's mode and prices with its median, flagging each fill.

    Only lines with missing values are joined; all others pass through without a shuffle.
    """
    lines_df = lines_df.withColumn("unitprice", nan_to_null(col("unitprice")))
    product_lines_df = lines_df.where(isnotnull("stockcode"))
    priced_df = product_lines_df.where(is_positive_finite(col("unitprice")))
    quantiles = {"usual_price": 0.5}
    description_lookup, price_lookup = run_concurrently(
        lines_df.sparkSession,
        lambda: Lookup.of(
            mode_per_group(product_lines_df, ["stockcode"], "description")
        ),
        lambda: Lookup.of(
            exact_quantiles(priced_df, ["stockcode"], "unitprice", quantiles)
        ),
    )

    description_missing = isnull("description")
    price_missing = isnull("unitprice")
    needs_imputation = isnotnull("stockcode") & (description_missing | price_missing)
    incomplete_df = lookup_join(
        lines_df.where(needs_imputation), price_lookup, ["stockcode"]
    )
    incomplete_df = lookup_join(
        incomplete_df,
        description_lookup.named("stockcode", "usual_text"),
        ["stockcode"],
    )
    flag_cols = {
        "description_filled": description_missing & isnotnull("usual_text"),
        "price_filled": price_missing & isnotnull("usual_price"),
    }
    imputed_cols = {
        "description": coalesce("description", "usual_text"),
        "unitprice": coalesce("unitprice", "usual_price"),
    }
    unchanged_df = lines_df.where(~needs_imputation).withColumns(
        dict.fromkeys(flag_cols, lit(False))
    )
    return unchanged_df.unionByName(
        incomplete_df.withColumns(flag_cols | imputed_cols).select(
            *unchanged_df.columns
        )
    )
