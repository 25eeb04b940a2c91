"""Gold star schema: four dimensions and the sales fact table, all derived from silver."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    isnotnull,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from tillhouse.functions.invoices import invoice_type
from tillhouse.functions.times import date_id, to_calendar_date


def dim_customer(silver: DataFrame) -> DataFrame:
    """Return distinct customer and country pairs. A customer ID can have several rows."""
    return silver.select("CustomerID", "Country").distinct()


def dim_product(silver: DataFrame) -> DataFrame:
    """Return distinct combinations of stock code, description and unit price."""
    versions_df = silver.select("StockCode", "Description", "UnitPrice").distinct()
    return versions_df.toDF("stock_code", "description", "unit_price")


def dim_date(silver: DataFrame) -> DataFrame:
    """Return one row per sale date, with its date key and calendar attributes."""
    date_col = col("full_date")
    dates_df = (
        silver.select(to_calendar_date("InvoiceDate").alias("full_date"))
        .where(date_col.isNotNull())
        .distinct()
    )
    return dates_df.withColumns(
        {"date_id": date_id(date_col), **calendar_attributes(date_col)}
    )


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the date dimension's attribute columns. Sunday is day 1; weeks are ISO weeks."""
    return {
        "day_of_week": dayofweek(date_col),
        "day_name": date_format(date_col, "EEEE"),
        "day_of_month": dayofmonth(date_col),
        "day_of_year": dayofyear(date_col),
        "week_of_year": weekofyear(date_col),
        "month": month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "quarter": quarter(date_col),
        "year": year(date_col),
    }


def dim_invoice(silver: DataFrame) -> DataFrame:
    """Return one row per invoice, classified as regular or as a return."""
    invoices_df = silver.select("InvoiceNo").distinct().toDF("invoice_id")
    return invoices_df.withColumn("invoice_type", invoice_type(col("invoice_id")))


def fact_sales(silver: DataFrame, *keep: str) -> DataFrame:
    """Return dated silver rows with keys to the four dimensions, plus any columns in `keep`.

    The date key is derived from the timestamp the same way as in the dimension, so no join or
    shuffle is needed and duplicate dimension keys cannot fan out the fact rows.
    """
    return silver.where(isnotnull("InvoiceDate")).select(
        col("InvoiceNo").alias("invoice_id"),
        col("CustomerID").alias("customer_id"),
        col("StockCode").alias("stock_code"),
        date_id(to_calendar_date("InvoiceDate")).alias("date_id"),
        col("Quantity").alias("quantity"),
        col("UnitPrice").alias("unit_price"),
        col("TotalAmount").alias("total_amount"),
        *keep,
    )


STAR_BUILDERS = {
    "dim_customer": dim_customer,
    "dim_product": dim_product,
    "dim_date": dim_date,
    "dim_invoice": dim_invoice,
    "fact_sales": fact_sales,
}


def join_sales_to_dates(fact_df: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Inner-join the fact table to the date dimension to add full_date.

    The dimension has one row per day, so it stays small enough to broadcast.
    """
    return fact_df.join(
        broadcast(dim_date_df.select("date_id", "full_date")), "date_id"
    )


def resolve_load_time(loaded_at: datetime | None = None) -> datetime:
    """Return the load time, defaulting to now. Naive datetimes are treated as UTC."""
    if loaded_at is None:
        return datetime.now(UTC)
    return loaded_at if loaded_at.tzinfo else loaded_at.replace(tzinfo=UTC)


def with_created_date(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the load time as created_date. All tables in a run are given the same load time."""
    return df.withColumn("created_date", lit(resolve_load_time(loaded_at)))
