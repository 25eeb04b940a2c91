"""Market basket analysis for cross-selling and product bundles."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from tillhouse.functions.invoices import is_sale
from tillhouse.operators.cooccurrence import Baskets, frequent_itemsets, frequent_pairs


def find_basket_pairs(bronze: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found on at least `min_baskets` invoices, with confidence and lift."""
    sales_df = bronze.where(is_sale(col("invoiceno"), col("quantity")))
    baskets = Baskets.of(sales_df, basket="invoiceno", item="stockcode")
    return (
        frequent_pairs(baskets, min_baskets)
        .withColumnsRenamed({"item_a": "code_a", "item_b": "code_b"})
        .withColumn("confidence", col("pair_baskets") / col("baskets_a"))
        .withColumn("lift", col("confidence") * baskets.count / col("baskets_b"))
    )


def find_frequent_itemsets(
    fact: DataFrame, min_baskets: int = 5, support_divisor: int = 500
) -> DataFrame:
    """Return itemsets on at least `min_baskets` invoices with support >= 1 / `support_divisor`."""
    baskets = Baskets.of(fact, basket="invoice_id", item="stock_code")
    return frequent_itemsets(
        baskets, max(min_baskets, math.ceil(baskets.count / support_divisor))
    ).select(
        array_join("items", "|").alias("itemset"),
        size("items").alias("item_count"),
        "basket_count",
        (col("basket_count") / baskets.count).alias("support"),
    )
