"""Tests for the models: holdout accuracy against baselines, data leakage and very small inputs."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_rows,
    data_dir,
)
from tillhouse.models import queries
from tillhouse.models.clusters import RFM_FEATURES, cluster_customers
from tillhouse.models.demand import forecast_demand
from tillhouse.models.repeat_purchase import predict_repeat_purchase
from tillhouse.session import create_small_df


def run_query_to_pandas(spark, query) -> pd.DataFrame:
    return query(spark, data_dir("sf0.1")).toArrow().to_pandas()


@pytest.fixture(scope="module")
def sales() -> pd.DataFrame:
    """Return sales facts joined to their dates, with `age` in days before the latest sale."""
    table_names = ["past_fact_sales", "past_dim_date"]
    fact_df, dates_df = (
        pd.read_parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in table_names
    )
    sales_df = fact_df.merge(dates_df[["date_id", "full_date"]])
    full_date = pd.to_datetime(sales_df.full_date)
    return sales_df.assign(age=(full_date.max() - full_date).dt.days)


def test_clusters_have_lower_inertia_than_spend_quintiles(spark, sales):
    customers = (
        run_query_to_pandas(spark, queries.customer_clusters)
        .set_index("customer_id")
        .sort_index()
    )
    assert np.allclose(customers.spend, sales.groupby("customer_id").total_amount.sum())
    log_features = np.log1p(customers[RFM_FEATURES])
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def inertia(labels: pd.Series) -> float:
        return (
            ((z_scores - z_scores.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    quintiles = pd.qcut(customers.spend.rank(method="first"), 5, labels=False)
    assert inertia(customers.cluster_no) <= 0.75 * inertia(quintiles)
    centroids = z_scores.groupby(customers.cluster_no).mean()
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == customers.cluster_no).mean() >= 0.95
    assert customers.groupby("cluster_no").spend.mean().is_monotonic_increasing


def test_repeat_purchase_model_beats_constant_baseline(spark, sales):
    predictions = (
        run_query_to_pandas(spark, queries.repeat_purchase_model)
        .set_index("customer_id")
        .sort_index()
    )
    history = sales[sales.age >= 90].groupby("customer_id")
    assert predictions.recency_days.to_dict() == (history.age.min() - 90).to_dict()
    assert predictions.frequency.to_dict() == history.invoice_id.nunique().to_dict()
    assert (
        predictions.bought_again
        == predictions.index.isin(sales[sales.age < 90].customer_id)
    ).all()
    assert predictions.probability.between(0, 1).all()
    brier_score = ((predictions.probability - predictions.bought_again) ** 2).mean()
    assert brier_score <= 0.95 * predictions.bought_again.var(ddof=0)


def test_demand_forecast_beats_previous_period_baseline(spark, sales):
    predictions = run_query_to_pandas(spark, queries.demand_forecast).set_index(
        "stock_code"
    )
    assert set(predictions.index) == set(sales[sales.age >= 28].stock_code)
    for period, name in enumerate(["actual_units", "previous_units"]):
        units = sales[sales.age // 28 == period].groupby("stock_code").quantity.sum()
        assert (
            predictions[name] == units.reindex(predictions.index, fill_value=0)
        ).all()

    def rmsle(forecast: pd.Series) -> float:
        return np.sqrt(
            ((np.log1p(forecast) - np.log1p(predictions.actual_units)) ** 2).mean()
        )

    assert (
        np.isfinite(predictions.forecast_units) & (predictions.forecast_units >= 0)
    ).all()
    assert rmsle(predictions.forecast_units) <= 0.85 * rmsle(predictions.previous_units)


def create_sales_df(spark, *rows: tuple[int, str, date]) -> DataFrame:
    return create_small_df(
        spark,
        [(*row, f"{row[0]}-{row[2]}", 2, 3.0) for row in rows],
        "customer_id long, stock_code string, full_date date, invoice_id string, quantity int, "
        "total_amount double",
    )


def test_model_training_includes_earliest_periods(spark):
    """The only training signal in this dataset comes from years before the cutoff."""
    early_sales = [
        (1, "A", date(2015, 1, 1) + timedelta(days)) for days in (0, 30, 100)
    ]
    sales_df = create_sales_df(spark, *early_sales, (2, "B", date(2022, 1, 1)))
    forecast = (
        forecast_demand(sales_df, hold_out=False).where("stock_code = 'B'").first()
    )
    assert 0 < forecast.forecast_units != forecast.previous_units
    lapsed, recent = (
        predict_repeat_purchase(sales_df, hold_out=False)
        .orderBy("customer_id")
        .collect()
    )
    assert lapsed.probability < recent.probability


def test_identical_customers_share_cluster_when_k_exceeds_distinct_points(spark):
    day = date(2022, 1, 1)
    sales_df = create_sales_df(
        spark, (1, "A", day), (2, "A", day), (3, "A", day), (3, "B", day)
    )
    clusters_df = cluster_customers(sales_df).select("customer_id", "cluster_no")
    assert_rows(clusters_df, [(1, 1), (2, 1), (3, 2)])
