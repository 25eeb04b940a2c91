"""Repeat purchase prediction using logistic regression on each customer's order history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from tillhouse.models.history import linear_score, training_rows, with_age
from tillhouse.sources.scratch import materialize_with_metrics


def predict_repeat_purchase(
    sales: DataFrame, horizon_days: int = 90, hold_out: bool = True
) -> DataFrame:
    """Predict each customer's probability of a purchase within `horizon_days` after the cutoff.

    With `hold_out`, the cutoff is `horizon_days` before the latest sale and bought_again holds the
    actual outcome; otherwise the cutoff is the latest sale. Training examples are taken every
    `horizon_days` back to the first sale, which prevents leakage from after the cutoff.
    """
    examples, metrics = materialize_with_metrics(
        _build_training_examples(
            with_age(sales, horizon_days if hold_out else 0), horizon_days
        ),
        {
            "examples": count_if(col("origin") > 0),
            "repeats": count_if((col("origin") > 0) & col("bought_again")),
        },
    )
    recency = col("recency_days")
    tenure = col("tenure_days")
    features = [
        log1p(recency),
        log1p(tenure),
        log("frequency"),
        log1p("recent_orders"),
        (recency + 1) / (tenure + 1),
    ]
    if 0 < metrics["repeats"] < metrics["examples"]:
        training = training_rows(examples, features, col("bought_again"))
        model = LogisticRegression(regParam=0.01, tol=1e-5).fit(training)
        probability = 1 / (1 + exp(-linear_score(model, features)))
    else:
        probability = lit((metrics["repeats"] + 1) / (metrics["examples"] + 2))
    label_cols = ["bought_again"] if hold_out else []
    return examples.where(col("origin") == 0).select(
        "customer_id",
        "recency_days",
        "frequency",
        *label_cols,
        probability.alias("probability")
    )


def _build_training_examples(sales: DataFrame, horizon_days: int) -> DataFrame:
    """Build features and a repeat purchase label per forecast origin and existing customer."""
    orders = sales.select("customer_id", "invoice_id", "age").distinct()
    age = col("age")
    is_past = age >= 0
    # An order contributes to the features of every later origin and the label of the preceding one.
    origins = sequence(lit(0), age + horizon_days, lit(horizon_days))
    return (
        orders.withColumn("origin", explode(origins))
        .withColumn("age", age - col("origin"))
        .groupBy("origin", "customer_id")
        .agg(
            F.min(when(is_past, age)).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            count_distinct(when(is_past, col("invoice_id"))).alias("frequency"),
            count_if(is_past & (age < 2 * horizon_days)).alias("recent_orders"),
            bool_or(~is_past).alias("bought_again"),
        )
        .where(col("frequency") > 0)
    )
