"""Next-period demand forecasting with a single regression model shared by all products."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expm1,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    when,
)

from tillhouse.models.history import linear_score, training_rows, with_age
from tillhouse.sources.scratch import materialize_with_metrics

# Lookback window lengths, in periods, for each product's sales features.
LOOKBACKS = (1, 3, 6, 13, 26)

_HOLDOUT_ORIGIN = -1


def forecast_demand(
    sales: DataFrame, horizon_days: int = 28, hold_out: bool = True
) -> DataFrame:
    """Return each product's units for the period up to the cutoff and a forecast for the next.

    Each period lasts `horizon_days`. With `hold_out`, the cutoff is one period before the latest
    sale and actual_units holds the observed demand; otherwise the cutoff is the latest sale. The
    model is fitted to log units so that bulk orders don't dominate. Training examples are taken at
    the end of every earlier period, which prevents leakage from after the cutoff.
    """
    sales_with_age = with_age(
        sales.where(col("quantity") > 0), horizon_days if hold_out else 0
    )
    target = when(col("origin") > 0, log1p("actual_units"))
    examples, metrics = materialize_with_metrics(
        _build_training_examples(sales_with_age, horizon_days),
        {"least": F.min(target), "most": F.max(target)},
    )
    features = [log("periods")]
    for lookback in LOOKBACKS:
        periods = least("periods", lit(lookback))
        features += [col(f"log_units_{lookback}") / periods]
        features += [log1p(col(f"lines_{lookback}") / periods)]
    if metrics["least"] != metrics["most"]:
        training = training_rows(examples, features, target)
        model = LinearRegression(solver="normal", regParam=0.01).fit(training)
        forecast = expm1(greatest(linear_score(model, features), lit(0.0)))
    else:
        forecast = col("previous_units").cast("double")
    label_cols = ["actual_units"] if hold_out else []
    return examples.where(col("origin") == 0).select(
        "stock_code", "previous_units", *label_cols, forecast.alias("forecast_units")
    )


def _build_training_examples(sales: DataFrame, horizon_days: int) -> DataFrame:
    """Build features and next-period units for each product and period since its first sale.

    `origin` counts periods back from the cutoff. Rows per product are bounded by the period count.
    """
    units, origin = col("units"), col("origin")
    period_sales = sales.groupBy(
        "stock_code", floor(col("age") / horizon_days).alias("period")
    ).agg(F.sum("quantity").alias("units"), count("*").alias("lines"))
    product_window = Window.partitionBy("stock_code")
    next_sale = lead("period", 1, _HOLDOUT_ORIGIN - 1).over(
        product_window.orderBy(desc("period"))
    )
    has_sales = (origin == col("period")).cast("int")
    periods = (
        period_sales.withColumn("until", next_sale + 1)
        .withColumn("origin", explode(sequence("period", "until")))
        .withColumns({name: col(name) * has_sales for name in ("units", "lines")})
    )
    time_window = product_window.orderBy(origin.desc())

    def rolling_sum(value: Column, lookback: int) -> Column:
        return F.sum(value).over(time_window.rowsBetween(1 - lookback, 0))

    return periods.select(
        "origin",
        "stock_code",
        row_number().over(time_window).alias("periods"),
        units.alias("previous_units"),
        lead(units).over(time_window).alias("actual_units"),
        *[
            rolling_sum(log1p(units), lookback).alias(f"log_units_{lookback}")
            for lookback in LOOKBACKS
        ],
        *[
            rolling_sum(col("lines"), lookback).alias(f"lines_{lookback}")
            for lookback in LOOKBACKS
        ],
    ).where(origin > _HOLDOUT_ORIGIN)
