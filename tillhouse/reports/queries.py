"""Entry points that run the business reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake.inputs import (
    read_historical_sales,
    read_historical_star,
    compute_silver,
)
from tillhouse.reports import baskets, customers, products, returns, sales
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table, store


def star_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, customers and revenue by invoice type, country, year and quarter."""
    table_names = ["fact_sales", "dim_invoice", "dim_customer", "dim_date"]
    return sales.revenue_rollup(read_historical_star(spark, data_dir, table_names))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios for each country."""
    return sales.monthly_growth(compute_silver(spark, data_dir))


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of order values in each country."""
    return sales.order_value_distribution(compute_silver(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and net amount of every raw invoice."""
    return sales.invoice_totals(read_table(spark, data_dir, "invoice_lines"))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten products by revenue."""
    return products.top_products_by_country(compute_silver(spark, data_dir))


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute their cumulative revenue share."""
    star = read_historical_star(spark, data_dir, ["fact_sales", "dim_product"])
    return products.revenue_share(star["fact_sales"], star["dim_product"])


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a gold table of product prices with their validity periods."""
    history = products.price_history(compute_silver(spark, data_dir))
    return store(history, f"{new_scratch_path(spark, 'gold')}/product_price_history")


def product_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that refer to the same product, based on shared descriptions."""
    return products.group_stock_codes(read_table(spark, data_dir, "past_dim_product"))


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returns with sales for each product."""
    return returns.returns_by_product(read_table(spark, data_dir, "invoice_lines"))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per month and country, including guest sales and net of refunds."""
    return returns.net_revenue(read_table(spark, data_dir, "invoice_lines"))


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its original purchase, keeping unmatched returns."""
    return returns.match_returns(read_table(spark, data_dir, "invoice_lines"))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(read_historical_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-purchase month."""
    return customers.cohort_retention(read_historical_sales(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer spend segment transitions from the historical to the current period."""
    past_fact = read_table(spark, data_dir, "past_fact_sales")
    return customers.segment_migration(past_fact, compute_silver(spark, data_dir))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a gold table of customer countries with their validity periods."""
    history = customers.country_history(compute_silver(spark, data_dir))
    return store(history, f"{new_scratch_path(spark, 'gold')}/customer_country_history")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers over the trailing 1, 7, 30 and 90 days for each trading day."""
    return customers.approx_active_customers(
        read_table(spark, data_dir, "invoice_lines")
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together at least three times, with confidence and lift."""
    return baskets.find_basket_pairs(read_table(spark, data_dir, "invoice_lines"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size, treating each invoice as a basket of products."""
    return baskets.find_frequent_itemsets(
        read_table(spark, data_dir, "past_fact_sales")
    )
