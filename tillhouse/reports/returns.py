"""Reports on returns, computed from bronze because silver cleaning filters returns out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, try_divide, unix_seconds, when

from tillhouse.functions.invoices import is_return, is_sale
from tillhouse.functions.numbers import is_positive_finite, total
from tillhouse.functions.times import first_day_of_month, invoice_time
from tillhouse.lake.silver import has_required_keys, standardize, deduplication_order
from tillhouse.operators.asof import asof_join
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.operators.ranking import first_per_group
from tillhouse.schemas import BRONZE, LINE_KEY
from tillhouse.sources.scratch import materialize


def returns_by_product(bronze: DataFrame) -> DataFrame:
    """Compute units sold and returned, refunds and return rate per product from distinct lines."""
    invoice = col("invoiceno")
    quantity = col("quantity")
    price = col("unitprice")
    is_sold = is_sale(invoice, quantity)
    is_returned = is_return(invoice, quantity)
    units = F.abs(quantity.cast("bigint"))
    refund = when(is_returned & is_positive_finite(price), units * price)
    return (
        bronze.where(isnotnull("stockcode") & (is_sold | is_returned))
        .select(*map(str.lower, BRONZE))
        .distinct()
        .groupBy("stockcode")
        .agg(
            total(when(is_sold, units)).alias("units_sold"),
            total(when(is_returned, units)).alias("units_returned"),
            total(refund).alias("returned_amount"),
        )
        .withColumn("return_rate", try_divide("units_returned", "units_sold"))
    )


def net_revenue(bronze: DataFrame) -> DataFrame:
    """Compute net revenue per month and country, with the guest sales and refunds the marts omit.

    `customer_sales` equals the sales mart's revenue. Guest sales and returns also follow silver's
    deduplication rule: keep the line with the largest absolute quantity per invoice, product and
    line type, then drop lines without a timestamp or a positive price.
    """
    quantity = col("Quantity")
    sale_type = when(isnull("CustomerID"), "guest_sales").otherwise("customer_sales")
    line_type = when(quantity > 0, sale_type).when(
        is_return(col("InvoiceNo"), quantity), "refunds"
    )
    lines = standardize(bronze, line_type.alias("kind")).dropna(
        subset=[*LINE_KEY, "kind"]
    )
    order_by = [F.abs(quantity.cast("bigint")).desc(), *deduplication_order()]
    deduplicated = first_per_group(lines, [*LINE_KEY, "kind"], order_by)
    amount = quantity * col("UnitPrice")
    line_types = ["customer_sales", "guest_sales", "refunds"]
    return (
        deduplicated.where((col("UnitPrice") > 0) & isnotnull("InvoiceDate"))
        .groupBy(first_day_of_month(col("InvoiceDate")).alias("month_start"), "country")
        .agg(
            *[
                total(when(col("kind") == name, F.abs(amount))).alias(name)
                for name in line_types
            ],
            F.sum(amount).alias("net_revenue"),
        )
    )


def match_returns(bronze: DataFrame) -> DataFrame:
    """As-of join each return to the customer's most recent purchase of the product, if any."""
    invoice = col("invoiceno")
    quantity = col("quantity")
    keys = ["stockcode", "customerid"]
    timestamp = invoice_time(col("invoicedate"))
    returns = materialize(
        bronze.where(has_required_keys() & is_return(invoice, quantity))
        .select(invoice.alias("return_invoice"), *keys, timestamp.alias("return_time"))
        .where(isnotnull("return_time"))
        .distinct()
    )
    sales = bronze.where(has_required_keys() & is_sale(invoice, quantity))
    # Few sales are ever returned, so filter with a semi join before parsing timestamps.
    sales = lookup_join(
        sales, Lookup.of(returns.select(*keys).distinct()), keys, "left_semi"
    )
    sales = sales.select(
        *keys, invoice.alias("sale_invoice"), timestamp.alias("sale_time")
    )
    minutes = (unix_seconds("return_time") - unix_seconds("sale_time")) / 60
    return asof_join(returns, sales, keys, "return_time", "sale_time").select(
        *returns.columns,
        "sale_invoice",
        "sale_time",
        minutes.cast("long").alias("minutes_between"),
    )
