"""Models trained on a data directory's closed years, holding out the latest days for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake.inputs import read_historical_sales
from tillhouse.models.clusters import cluster_customers
from tillhouse.models.demand import forecast_demand
from tillhouse.models.repeat_purchase import predict_repeat_purchase


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return cluster_customers(read_historical_sales(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 90-day repeat purchase probability and the actual outcome."""
    return predict_repeat_purchase(read_historical_sales(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual units for the latest 28 days."""
    return forecast_demand(read_historical_sales(spark, data_dir))
