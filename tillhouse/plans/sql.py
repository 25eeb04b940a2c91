"""Independent DuckDB reference queries that the tests use to validate the Spark job reports."""

from tillhouse.incremental.sql import SILVER_UPSERT
from tillhouse.lake import sql as lake
from tillhouse.profiling import sql as profiling
from tillhouse.schemas import AMOUNT_COLUMNS, ROW_KEYS

STORED_TABLES = f"""
SELECT 'silver' AS table_name, count(*) AS row_count,
       count(DISTINCT (InvoiceNo, StockCode)) AS key_count,
       coalesce(sum(TotalAmount), 0) AS total_amount FROM ({lake.SILVER})
UNION ALL
SELECT 'dim_customer', count(*), count(DISTINCT CustomerID), NULL FROM ({lake.DIM_CUSTOMER})
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT stock_code), NULL FROM ({lake.DIM_PRODUCT})
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT full_date), NULL FROM ({lake.DIM_DATE})
UNION ALL SELECT 'dim_invoice', count(*), count(DISTINCT invoice_id), NULL FROM ({lake.DIM_INVOICE})
UNION ALL
SELECT 'fact_sales', count(*), count(DISTINCT (invoice_id, stock_code)),
       coalesce(sum(total_amount), 0) FROM ({lake.FACT_SALES})
"""

STAR_BUILD = f"SELECT table_name, row_count, key_count FROM ({STORED_TABLES})"

LAKE_TO_WAREHOUSE = f"""
WITH sizes AS (
    SELECT table_name, row_count AS lake_rows, table_name <> 'silver' AS in_star
    FROM ({STORED_TABLES})
    UNION ALL SELECT 'sales_summary', count(*), false FROM ({lake.SALES_SUMMARY})
    UNION ALL SELECT 'customer_metrics', count(*), false FROM ({lake.CUSTOMER_METRICS}))
SELECT table_name, lake_rows, bool_and(in_star OR lake_rows > 0) OVER () AS lake_valid,
       CASE WHEN lake_valid AND in_star THEN lake_rows END AS warehouse_rows
FROM sizes
"""

PUBLISH_CUSTOMER_SEGMENTS = f"""
SELECT CustomerID, TotalSpend, {lake.SEGMENT.format("TotalSpend")} AS CustomerSegment
FROM ({lake.CUSTOMER_METRICS})
"""

BI_CSV_EXPORT = f"""
SELECT 'sales_summary' AS export_name, count(*) AS row_count, count(DISTINCT Country) AS countries,
       count(*) - count(Country) AS null_countries, coalesce(sum(Revenue), 0) AS total_amount
FROM ({lake.SALES_SUMMARY})
UNION ALL
SELECT 'customer_metrics', count(*), count(DISTINCT Country), count(*) - count(Country),
       coalesce(sum(TotalSpend), 0)
FROM ({lake.CUSTOMER_METRICS})
"""

STAR_SIZES = """
SELECT 'dim_customer' AS table_name, 1 AS load_order, count(*) AS row_count FROM past_dim_customer
UNION ALL SELECT 'dim_product', 2, count(*) FROM past_dim_product
UNION ALL SELECT 'dim_date', 3, count(*) FROM past_dim_date
UNION ALL SELECT 'dim_invoice', 4, count(*) FROM past_dim_invoice
UNION ALL SELECT 'fact_sales', 5, count(*) FROM past_fact_sales
"""

CATALOG_INVENTORY = f"""
SELECT sizes.table_name, lower(column_name) AS column_name, ordinal_position::INT AS ordinal,
       CASE WHEN c.data_type = 'VARCHAR' THEN 'string' WHEN c.data_type = 'INTEGER' THEN 'int'
            WHEN c.data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE lower(c.data_type) END AS data_type,
       row_count
FROM ({STAR_SIZES}) sizes
JOIN information_schema.columns c ON c.table_name = 'past_' || sizes.table_name
"""

WAREHOUSE_LOAD = f"""
SELECT table_name, load_order, row_count AS source_rows, row_count AS loaded_rows, true AS verified
FROM ({STAR_SIZES})
"""

EXPLORE_REPORT = f"""
WITH counts AS ({profiling.COLUMN_COUNTS}),
numbers AS (
    SELECT column_name, count(*) - count(x) AS missing, count(DISTINCT x) AS different,
           median(x) AS fill_number
    FROM ({profiling.NUMBERS}) GROUP BY 1),
texts AS (
    SELECT column_name, value_text AS fill_text FROM ({profiling.TOP_VALUES}) WHERE rank_no = 1),
filled AS (
    SELECT column_name, avg(x) AS mean_value, stddev_samp(shifted) AS std_value
    FROM (SELECT *, {profiling.SHIFTED_BY_MIN} FROM ({profiling.IMPUTED_NUMBERS})) GROUP BY 1),
boxes AS ({profiling.BOXPLOT_STATS}),
related AS (
    SELECT column_x AS column_name, correlation FROM ({profiling.CORRELATION_MATRIX})
    WHERE column_y = 'quantity')
SELECT column_name, coalesce(missing, missing_count) AS missing_count,
       coalesce(different, distinct_count) AS distinct_count, fill_number, fill_text, mean_value,
       std_value, outliers_low + outliers_high AS outlier_count, correlation AS quantity_correlation
FROM counts
LEFT JOIN numbers USING (column_name) LEFT JOIN texts USING (column_name)
LEFT JOIN filled USING (column_name) LEFT JOIN boxes USING (column_name)
LEFT JOIN related USING (column_name)
"""


def build_table_sql(name: str, silver_table: str) -> str:
    """Return a lake table's SQL, rewritten to use `silver_table` as its silver source."""
    return getattr(lake, name.upper()).replace(lake.SILVER, f"FROM {silver_table}")


def _build_table_changes_sql(name: str) -> str:
    key_cols = ", ".join(ROW_KEYS[name])
    amount_sql = (
        f"coalesce(sum({AMOUNT_COLUMNS[name]}), 0)"
        if name in AMOUNT_COLUMNS
        else "NULL"
    )
    return f"""(
    WITH old AS ({build_table_sql(name, "built")}), new AS ({build_table_sql(name, "merged")})
    SELECT '{name}' AS table_name, (SELECT count(*) FROM old) AS rows_before,
           count(*) AS rows_after,
           (SELECT count(*) FROM (SELECT {key_cols} FROM new EXCEPT SELECT {key_cols} FROM old))
               AS keys_added,
           (SELECT count(*) FROM (SELECT {key_cols} FROM old EXCEPT SELECT {key_cols} FROM new))
               AS keys_removed,
           {amount_sql}::DOUBLE AS amount_after, true AS reconciled
    FROM new)"""


LAKE_REFRESH = f"""
WITH built AS MATERIALIZED ({lake.SILVER}), merged AS MATERIALIZED ({SILVER_UPSERT})
{" UNION ALL ".join(map(_build_table_changes_sql, ROW_KEYS))}
"""


def _build_erasure_counts_sql(name: str) -> str:
    id_col = "customer_id" if name == "fact_sales" else "CustomerID"
    has_no_customer_id = name in (
        "dim_product",
        "dim_date",
        "dim_invoice",
        "sales_summary",
    )
    customer_count_sql = (
        "NULL::BIGINT" if has_no_customer_id else f"count(DISTINCT {id_col})"
    )
    counts_sql = f"count(*) AS n, {customer_count_sql} AS customers"
    before_sql, after_sql = (
        (
            f"FROM {bronze_table}"
            if name == "bronze"
            else build_table_sql(name, silver_table)
        )
        for bronze_table, silver_table in (
            ("invoice_lines", "built"),
            ("erased", "rebuilt"),
        )
    )
    return f"""
    SELECT '{name}' AS table_name, a.n AS rows_before, b.n AS rows_after,
           a.customers AS customers_before, b.customers AS customers_after
    FROM (SELECT {counts_sql} FROM ({before_sql})) a, (SELECT {counts_sql} FROM ({after_sql})) b"""


CUSTOMER_ERASURE = f"""
WITH erased AS MATERIALIZED (
    SELECT * REPLACE (
        CASE WHEN max({lake.TIME}) OVER (PARTITION BY customerid) < TIMESTAMP '2024-01-01'
             THEN NULL ELSE customerid END AS customerid)
    FROM invoice_lines),
built AS MATERIALIZED ({lake.SILVER}),
rebuilt AS MATERIALIZED ({lake.SILVER.replace("invoice_lines", "erased")})
{" UNION ALL ".join(map(_build_erasure_counts_sql, ["bronze", *ROW_KEYS]))}
"""
