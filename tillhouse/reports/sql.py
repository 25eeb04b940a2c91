"""Independent DuckDB reference queries that the tests use to validate the Spark reports."""

from tillhouse.lake.sql import HAS_KEYS, SEGMENT, SILVER, STANDARD_COLUMNS, TIME

DATED_SALES = (
    "SELECT f.*, full_date FROM past_fact_sales f JOIN past_dim_date USING (date_id)"
)

STAR_REVENUE_ROLLUP = """
SELECT (4 - bit_count(grouping(invoice_type, country, year, quarter)))::INT AS depth,
       invoice_type, country, year, quarter, count(DISTINCT invoice_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, sum(total_amount) AS revenue
FROM past_fact_sales
LEFT JOIN past_dim_invoice USING (invoice_id)
LEFT JOIN past_dim_date USING (date_id)
LEFT JOIN (SELECT customerid AS customer_id, min(country) AS country
           FROM past_dim_customer GROUP BY 1) USING (customer_id)
GROUP BY ROLLUP (invoice_type, country, year, quarter) HAVING count(*) > 0
"""

MONTHLY_GROWTH = f"""
WITH sold AS (
    SELECT Country AS country, date_trunc('month', InvoiceDate) AS month_start,
           sum(TotalAmount) AS revenue
    FROM ({SILVER}) WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2),
calendar AS (
    SELECT country,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month
    FROM sold GROUP BY 1),
months AS (
    SELECT c.country, c.month::DATE AS month_start, coalesce(revenue, 0) AS revenue
    FROM calendar c
    LEFT JOIN sold s ON c.country IS NOT DISTINCT FROM s.country AND c.month = s.month_start)
SELECT *, revenue / nullif(lag(revenue, 1) OVER in_time, 0) AS month_ratio,
       revenue / nullif(lag(revenue, 12) OVER in_time, 0) AS year_ratio,
       sum(revenue) OVER (PARTITION BY country, year(month_start) ORDER BY month_start)
           AS year_to_date
FROM months WINDOW in_time AS (PARTITION BY country ORDER BY month_start)
"""

ORDER_VALUE_DISTRIBUTION = f"""
SELECT country, count(*) AS order_count, avg(x) AS mean_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
       quantile_cont(x, 0.99) AS p99, max(x) AS max_value
FROM (SELECT Country AS country, sum(TotalAmount) AS x FROM ({SILVER}) GROUP BY InvoiceNo, Country)
GROUP BY 1
"""

INVOICE_TOTALS = f"""
SELECT invoiceno, CASE WHEN invoiceno LIKE 'C%' THEN 'Return' ELSE 'Regular' END AS invoice_type,
       count(*) AS line_count, count(DISTINCT stockcode) AS products,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       round(coalesce(sum(quantity * try_cast(unitprice AS DECIMAL(24, 8))), 0), 2)::DOUBLE
           AS net_amount,
       min({TIME}) AS invoice_time, min(customerid) AS customerid
FROM invoice_lines WHERE invoiceno IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS_BY_COUNTRY = f"""
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY round(revenue, 2) DESC, stockcode)::INT
           AS rank_no,
       stockcode, revenue, units, customer_count
FROM (SELECT Country AS country, StockCode AS stockcode, sum(TotalAmount) AS revenue,
             sum(Quantity)::BIGINT AS units, count(DISTINCT CustomerID) AS customer_count
      FROM ({SILVER}) GROUP BY 1, 2)
QUALIFY rank_no <= 10
"""

PRODUCT_REVENUE_SHARE = """
WITH revenues AS (
    SELECT stock_code, sum(total_amount) AS revenue FROM past_fact_sales
    WHERE total_amount > 0 AND isfinite(total_amount) GROUP BY 1),
texts AS (
    SELECT stock_code, description FROM past_dim_product GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1)
SELECT stock_code, description, revenue, row_number() OVER best_first AS rank_no,
       sum(revenue) OVER best_first / sum(revenue) OVER () AS cumulative_share
FROM revenues LEFT JOIN texts USING (stock_code)
WINDOW best_first AS (ORDER BY round(revenue, 2) DESC, stock_code)
"""

PRODUCT_PRICE_HISTORY = f"""
WITH daily AS (
    SELECT stock_code, day, unit_price
    FROM (SELECT StockCode AS stock_code, InvoiceDate::DATE AS day, UnitPrice AS unit_price
          FROM ({SILVER}) WHERE InvoiceDate IS NOT NULL)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY stock_code, day
                               ORDER BY count(*) DESC, unit_price DESC) = 1),
changes AS (
    SELECT * FROM daily
    QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY stock_code ORDER BY day))
SELECT stock_code, (row_number() OVER in_time)::INT AS version_no, unit_price, day AS valid_from,
       lead(day) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY stock_code ORDER BY day)
"""

PRODUCT_CODE_GROUPS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT stock_code, description FROM past_dim_product
    WHERE description <> 'NO DESCRIPTION' AND replace(description, ' ', '') <> ''),
reached (stock_code, other) AS (
    SELECT DISTINCT stock_code, stock_code FROM past_dim_product
    UNION
    SELECT reached.stock_code, far.stock_code
    FROM reached JOIN named near ON near.stock_code = other JOIN named far USING (description))
SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY 1
"""

RETURNS_BY_PRODUCT = """
SELECT stockcode, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       coalesce(-sum(quantity * unitprice)
                FILTER (quantity < 0 AND unitprice > 0 AND isfinite(unitprice)), 0)
           AS returned_amount,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM (SELECT DISTINCT * FROM invoice_lines)
WHERE stockcode IS NOT NULL AND quantity <> 0 AND (quantity < 0) = (invoiceno LIKE 'C%') GROUP BY 1
"""

NET_REVENUE = f"""
WITH others AS (
    SELECT *, CASE WHEN Quantity < 0 THEN 'refund' ELSE 'guest' END AS kind
    FROM (SELECT {STANDARD_COLUMNS} FROM invoice_lines)
    WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL
      AND (Quantity > 0 AND CustomerID IS NULL OR Quantity < 0 AND InvoiceNo LIKE 'C%')
    QUALIFY row_number() OVER (
        PARTITION BY InvoiceNo, StockCode, kind
        ORDER BY abs(Quantity::BIGINT) DESC, UnitPrice DESC, Description, InvoiceDate NULLS LAST,
                 CustomerID NULLS LAST, Country NULLS LAST) = 1),
amounts AS (
    SELECT InvoiceDate, Country, 'customer' AS kind, TotalAmount AS amount FROM ({SILVER})
    UNION ALL
    SELECT InvoiceDate, Country, kind, Quantity * UnitPrice FROM others WHERE UnitPrice > 0)
SELECT date_trunc('month', InvoiceDate)::DATE AS month_start, Country AS country,
       coalesce(sum(amount) FILTER (kind = 'customer'), 0) AS customer_sales,
       coalesce(sum(amount) FILTER (kind = 'guest'), 0) AS guest_sales,
       coalesce(-sum(amount) FILTER (kind = 'refund'), 0) AS refunds, sum(amount) AS net_revenue
FROM amounts WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
"""

RETURN_MATCHING = f"""
WITH timed AS (SELECT *, {TIME} AS time FROM invoice_lines WHERE {HAS_KEYS}),
taken_back AS (
    SELECT DISTINCT invoiceno AS return_invoice, stockcode, customerid, time AS return_time
    FROM timed WHERE quantity < 0 AND invoiceno LIKE 'C%' AND time IS NOT NULL),
sold AS (SELECT * FROM timed WHERE quantity > 0 AND invoiceno NOT LIKE 'C%')
SELECT r.*, s.invoiceno AS sale_invoice, s.time AS sale_time,
       date_diff('minute', s.time, return_time) AS minutes_between
FROM taken_back r
LEFT JOIN sold s
    ON s.customerid = r.customerid AND s.stockcode = r.stockcode AND s.time <= return_time
QUALIFY row_number() OVER (PARTITION BY return_invoice, r.stockcode, r.customerid, return_time
                           ORDER BY s.time DESC, s.invoiceno DESC) = 1
"""

CUSTOMER_RFM = f"""
WITH customers AS (
    SELECT customer_id, (max(max(full_date)) OVER () - max(full_date))::INT AS recency_days,
           count(DISTINCT invoice_id) AS frequency,
           round(sum(try_cast(total_amount AS DECIMAL(28, 8))), 2)::DOUBLE AS spend
    FROM ({DATED_SALES}) WHERE isfinite(total_amount) GROUP BY 1)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM customers
"""

COHORT_RETENTION = f"""
WITH sales AS (
    SELECT *, date_trunc('month', min(full_date) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
    FROM ({DATED_SALES})),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(total_amount) AS revenue
FROM sales JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""

SEGMENT_MIGRATION = f"""
SELECT CASE WHEN earlier IS NULL THEN 'None' ELSE {SEGMENT.format("earlier")} END AS past_segment,
       CASE WHEN later IS NULL THEN 'None' ELSE {SEGMENT.format("later")} END AS current_segment,
       count(*) AS customer_count, coalesce(sum(earlier), 0) AS past_spend,
       coalesce(sum(later), 0) AS current_spend
FROM (SELECT customer_id, sum(total_amount) AS earlier FROM past_fact_sales
      WHERE isfinite(total_amount) GROUP BY 1)
FULL JOIN (SELECT CustomerID AS customer_id, sum(TotalAmount) AS later FROM ({SILVER}) GROUP BY 1)
    USING (customer_id)
GROUP BY 1, 2
"""

CUSTOMER_COUNTRY_HISTORY = f"""
WITH daily AS (
    SELECT customer_id, day, country
    FROM (SELECT CustomerID AS customer_id, InvoiceDate::DATE AS day, Country AS country
          FROM ({SILVER}) WHERE InvoiceDate IS NOT NULL AND Country IS NOT NULL)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY count(*) DESC, country) = 1),
changes AS (
    SELECT * FROM daily
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY day))
SELECT customer_id, (row_number() OVER in_time)::INT AS version_no, country, day AS valid_from,
       lead(day) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY customer_id ORDER BY day)
"""

BASKET_PAIRS = """
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY stockcode) AS baskets
    FROM (SELECT DISTINCT invoiceno, stockcode FROM invoice_lines
          WHERE stockcode IS NOT NULL AND quantity > 0 AND invoiceno NOT LIKE 'C%'))
SELECT a.stockcode AS code_a, b.stockcode AS code_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
       count(*) / a.baskets * (SELECT count(DISTINCT invoiceno) FROM entries) / b.baskets AS lift
FROM entries a JOIN entries b ON a.invoiceno = b.invoiceno AND a.stockcode < b.stockcode
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""

FREQUENT_ITEMSETS = """
WITH RECURSIVE entries AS (
    SELECT DISTINCT invoice_id, stock_code,
           (SELECT count(DISTINCT invoice_id) FROM past_fact_sales) AS baskets
    FROM past_fact_sales),
common AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM entries
    QUALIFY n >= 5 AND n * 500 >= baskets),
held (invoice_id, codes, baskets, n) AS (
    SELECT invoice_id, [stock_code], baskets, n FROM common
    UNION ALL
    SELECT invoice_id, list_append(codes, stock_code), held.baskets,
           count(*) OVER (PARTITION BY codes, stock_code) AS together
    FROM held JOIN common USING (invoice_id) WHERE stock_code > codes[-1]
    QUALIFY together >= 5 AND together * 500 >= held.baskets)
SELECT array_to_string(codes, '|') AS itemset, len(codes)::INT AS item_count, n AS basket_count,
       n / baskets AS support
FROM (SELECT DISTINCT codes, baskets, n FROM held)
"""
