"""DuckDB reference queries that compute each incremental job's expected result by full rebuild."""

from tillhouse.lake import sql as lake

LATEST_VERSIONS = f"""
SELECT *, Quantity * UnitPrice AS TotalAmount FROM (
    SELECT {lake.STANDARD_COLUMNS} FROM invoice_feed WHERE {lake.HAS_KEYS}
    QUALIFY row_number() OVER (PARTITION BY invoiceno, stockcode ORDER BY feed_id DESC) = 1)
"""

LIVE_VERSIONS = (
    f"SELECT * FROM ({LATEST_VERSIONS}) WHERE Quantity > 0 AND UnitPrice > 0"
)

SILVER_UPSERT = f"""
SELECT * FROM ({lake.SILVER}) ANTI JOIN ({LATEST_VERSIONS}) USING (InvoiceNo, StockCode)
UNION ALL {LIVE_VERSIONS}
"""

FACT_MONTH_REFRESH = f"""
WITH facts AS (
    SELECT *, 1 AS earlier, 0 AS later FROM ({lake.FACT_SALES})
    UNION ALL
    SELECT {lake.FACT_COLUMNS}, 0, 1 FROM ({SILVER_UPSERT}) WHERE InvoiceDate IS NOT NULL),
compared AS (
    SELECT date_id // 100 AS month_id, total_amount, sum(earlier) AS earlier, sum(later) AS later
    FROM facts
    GROUP BY invoice_id, stock_code, customer_id, date_id, quantity, unit_price, total_amount)
SELECT month_id, sum(earlier)::BIGINT AS rows_before, sum(later)::BIGINT AS rows_after,
       coalesce(sum(total_amount) FILTER (later > 0), 0) AS amount_after,
       bool_or(earlier <> later) AS changed
FROM compared GROUP BY 1
"""

CUSTOMER_METRICS_REFRESH = f"WITH silver AS ({SILVER_UPSERT}) {lake.METRICS_OF_SILVER}"

DIM_PRODUCT_MERGE = f"""
SELECT stock_code, description, unit_price,
       CASE WHEN created_date IS NULL THEN 'inserted' WHEN seen THEN 'matched' ELSE 'kept' END
           AS merge_status,
       coalesce(created_date, TIMESTAMP '2025-01-02 02:00:00') AS created_date
FROM past_dim_product
FULL JOIN (SELECT *, true AS seen FROM ({lake.DIM_PRODUCT}))
    USING (stock_code, description, unit_price)
"""

DIM_CUSTOMER_UPSERT = f"""
WITH earlier AS (
    SELECT customerid AS id, min(country) AS previous_country, true AS known
    FROM past_dim_customer GROUP BY 1),
later AS (
    SELECT CustomerID AS id,
           first(Country ORDER BY InvoiceDate DESC, Country)
               FILTER (InvoiceDate IS NOT NULL AND Country IS NOT NULL) AS latest
    FROM ({lake.SILVER}) GROUP BY 1)
SELECT id AS CustomerID, coalesce(latest, previous_country) AS Country, previous_country,
       CASE WHEN known IS NULL THEN 'inserted'
            WHEN Country IS DISTINCT FROM previous_country THEN 'updated'
            ELSE 'unchanged' END AS merge_status
FROM earlier FULL JOIN later USING (id)
"""

# Surrogate key assignment order is unspecified, so the expected sales rows omit those keys.
DENORMALIZED_SALES = f"""
SELECT invoice_id, stock_code, date_id, quantity, total_amount, customer_id, Country AS country,
       Description AS description, unit_price
FROM (SELECT {lake.FACT_COLUMNS}, Country, Description FROM ({lake.SILVER}))
WHERE date_id IS NOT NULL
"""
