"""Customer reports: RFM, cohort retention, segment migration, country history and activity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    months_between,
    sequence,
    trunc,
    unix_date,
    when,
)

from tillhouse.functions.columns import stack
from tillhouse.functions.invoices import spend_segment
from tillhouse.functions.numbers import is_finite, to_cents, total
from tillhouse.functions.times import to_calendar_date, invoice_time
from tillhouse.operators.periods import build_validity_periods
from tillhouse.operators.quantiles import Frequencies
from tillhouse.operators.ranking import mode_per_group
from tillhouse.profiling.sketches import build_hll_sketch
from tillhouse.sources.scratch import materialize_with_metrics

SCORE_LEVELS = 5


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency (days before the latest sale overall), frequency and spend."""
    customers, metrics = materialize_with_metrics(
        sales.groupBy("customer_id").agg(
            unix_date(F.max("full_date")).alias("last_day"),
            count_distinct("invoice_id").alias("frequency"),
            F.sum("total_amount").alias("spend"),
        ),
        {"last_day": F.max("last_day")},
    )
    recency = lit(metrics["last_day"]).cast("int") - col("last_day")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "spend"
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Assign each customer quintile scores from 1 to 5 for recency, frequency and spend.

    A score increases by one for each quintile cutoff the customer strictly exceeds, so four exact
    order statistics per metric replace a global ranking of customers.
    """
    customers = compute_rfm_metrics(sales.where(is_finite(col("total_amount"))))
    customers = customers.withColumn("spend", to_cents("spend"))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "spend_score": col("spend"),
    }
    ranks = {
        f"bar_{level}": ceil(col("value_count") * level / SCORE_LEVELS) - 1
        for level in range(1, SCORE_LEVELS)
    }
    unpivoted = customers.select(stack(metrics, "score", "merit", "double"))
    cutoffs = Frequencies.of(unpivoted, ["score"], "merit").values_at(ranks).collect()

    def compute_score(name: str) -> Column:
        exceeds = [
            metrics[name] > row[key]
            for row in cutoffs
            if row.score == name
            for key in ranks
        ]
        return sum((flag.cast("int") for flag in exceeds), lit(1))

    return customers.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase cohort.

    Sales are pre-aggregated to one row per customer and month, which bounds both windows.
    """
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        sales.groupBy("customer_id", trunc("full_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), F.sum("amount").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def segment_migration(past_fact: DataFrame, silver: DataFrame) -> DataFrame:
    """Aggregate customers and spend by segment transition; 'None' marks new or churned customers."""
    past = past_fact.select("customer_id", col("total_amount").alias("past"))
    past = past.where(is_finite(col("past")))
    current = silver.select("CustomerID", "TotalAmount").toDF("customer_id", "current")
    periods = ["past", "current"]
    segments = [
        when(isnull(period), "None")
        .otherwise(spend_segment(period))
        .alias(f"{period}_segment")
        for period in periods
    ]
    return (
        past.unionByName(current, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(*[F.sum(period).alias(period) for period in periods])
        .groupBy(*segments)
        .agg(
            count("*").alias("customer_count"),
            *[total(period).alias(f"{period}_spend") for period in periods],
        )
    )


def country_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer countries for point-in-time sales attribution.

    Each day uses the most frequent country on the customer's lines, alphabetically first on ties.
    """
    dated = silver.where(isnotnull("InvoiceDate"))
    lines = dated.select("CustomerID", to_calendar_date("InvoiceDate"), "Country")
    lines = lines.toDF("customer_id", "day", "country")
    daily_countries = mode_per_group(lines, ["customer_id", "day"], "country")
    return build_validity_periods(daily_countries, "customer_id", "day", "country")


def approx_active_customers(
    bronze: DataFrame, window_days: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Count purchase lines and estimate distinct customers per trading day and trailing window.

    Lines are scanned once into daily HLL sketches; only the sketches are exploded into windows.
    """
    day = col("day")
    window_end_dates = sequence(day, date_add(day, col("window_days") - 1))
    return (
        bronze.where(isnotnull("customerid") & (col("quantity") > 0))
        .groupBy(to_calendar_date(invoice_time(col("invoicedate"))).alias("day"))
        .agg(
            count("*").alias("lines"),
            build_hll_sketch(col("customerid")).alias("customers"),
        )
        .withColumn("window_days", explode(lit(list(window_days))))
        .withColumn("activity_date", explode(window_end_dates))
        .groupBy("activity_date", "window_days")
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
            (F.max(day) == col("activity_date")).alias("is_trading_day"),
        )
        .where("is_trading_day")
        .drop("is_trading_day")
    )
