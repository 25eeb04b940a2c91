"""Independent DuckDB reference queries for the quality checks, used to test the Spark jobs."""

from tillhouse.lake import sql as lake
from tillhouse.schemas import BRONZE, FOREIGN_KEYS, ROW_KEYS, STAR_KEYS, STORED_TABLES

LAKE_VERIFY = f"""
WITH checked AS (
    SELECT 'silver' AS table_name, count(*) AS row_count,
           2 * count(*) - count(InvoiceDate) - count(Country) AS null_cells
    FROM ({lake.SILVER})
    UNION ALL
    SELECT 'sales_summary', count(*), count(*) - count(Country) FROM ({lake.SALES_SUMMARY})
    UNION ALL
    SELECT 'customer_metrics', count(*), 2 * count(*) - count(Country) - count(LastPurchaseDate)
    FROM ({lake.CUSTOMER_METRICS}))
SELECT *, 0 AS missing_columns,
       CASE WHEN row_count > 0 THEN 'Valid' WHEN table_name = 'silver' THEN 'Invalid'
            ELSE 'Invalid (Empty)' END AS status,
       min(row_count) OVER () > 0 AS ready
FROM checked
"""

_TABLE_COLUMNS_TEMPLATE = """
SELECT '{name}' AS table_name, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS declared_type,
       declared_type AS stored_type, null_count, 'ok' AS status
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({rows}))
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
JOIN (DESCRIBE {rows}) USING (column_name)
"""

_WITH_CREATED_DATE = "SELECT *, now()::TIMESTAMP AS created_date FROM ({})"

SCHEMA_CHECK = " UNION ALL ".join(
    _TABLE_COLUMNS_TEMPLATE.format(name=name, rows=query)
    for name, query in {
        "silver": lake.SILVER,
        "dim_customer": _WITH_CREATED_DATE.format(lake.DIM_CUSTOMER),
        "dim_product": _WITH_CREATED_DATE.format(lake.DIM_PRODUCT),
        "dim_date": _WITH_CREATED_DATE.format(lake.DIM_DATE),
        "dim_invoice": _WITH_CREATED_DATE.format(lake.DIM_INVOICE),
        "fact_sales": _WITH_CREATED_DATE.format(lake.FACT_SALES),
        "sales_summary": lake.SALES_SUMMARY,
        "customer_metrics": lake.CUSTOMER_METRICS,
    }.items()
)

NULL_PROFILE = """
SELECT count(*) AS total_records,
       count(*) - count(invoiceno) AS InvoiceNo, count(*) - count(stockcode) AS StockCode,
       count(*) - count(description) AS Description, count(*) - count(quantity) AS Quantity,
       count(*) - count(invoicedate) AS InvoiceDate, count(*) - count(unitprice) AS UnitPrice,
       count(*) - count(customerid) AS CustomerID, count(*) - count(country) AS Country
FROM invoice_lines
"""

CSV_REJECTS = f"""
SELECT file_name, line_no, raw_text, reason FROM ({lake.CSV_VERDICTS}) WHERE reason IS NOT NULL
"""

CSV_SCHEMA_INFERENCE = rf"""
WITH lines AS (
    SELECT file_name, f FROM ({lake.CSV_FIELDS})
    UNION ALL SELECT DISTINCT file_name, NULL FROM invoice_csv),
cells AS (
    SELECT file_name, unnest(f) AS text,
           unnest(['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice',
                   'CustomerID', 'Country']) AS column_name
    FROM lines),
widths AS (
    SELECT file_name, column_name, count(text) AS value_count, max(CASE
        WHEN NOT regexp_full_match(text, '[+-]?\d+(\.\d+)?') THEN 4
        WHEN text LIKE '%.%' OR text IS NOT NULL AND try_cast(text AS BIGINT) IS NULL THEN 3
        WHEN try_cast(text AS INT) IS NOT NULL THEN 1 WHEN text IS NOT NULL THEN 2 END) AS width
    FROM cells GROUP BY 1, 2)
SELECT file_name, column_name, value_count,
       ['int', 'bigint', 'double', 'string'][coalesce(width, 4)] AS inferred_type,
       ['int', 'bigint', 'double', 'string']
           [coalesce(max(width) OVER (PARTITION BY column_name), 4)] AS overall_type
FROM widths
"""

CLEANING_AUDIT = f"""
WITH judged AS (
    SELECT 'null_key' AS outcome, quantity FROM invoice_lines WHERE NOT ({lake.HAS_KEYS})
    UNION ALL
    SELECT CASE WHEN place > 1 THEN 'duplicate' WHEN Quantity <= 0 THEN 'bad_quantity'
                WHEN UnitPrice <= 0 THEN 'bad_price' WHEN InvoiceDate IS NULL THEN 'bad_date'
                ELSE 'loaded' END, Quantity
    FROM ({lake.RANKED_LINES}))
SELECT o.outcome, count(judged.outcome) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM unnest(['null_key', 'duplicate', 'bad_quantity', 'bad_price', 'bad_date', 'loaded']) o(outcome)
LEFT JOIN judged ON o.outcome = judged.outcome GROUP BY 1
"""

_WITHOUT_NAN = """
SELECT * REPLACE (CASE WHEN NOT isnan(unitprice) THEN unitprice END AS unitprice) FROM invoice_lines
"""

DUPLICATE_KEY_CONFLICTS = f"""
SELECT invoiceno, stockcode, count(*) AS row_count, count(DISTINCT line) AS versions,
       concat_ws(',', CASE WHEN count(DISTINCT [description]) > 1 THEN 'description' END,
                      CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
                      CASE WHEN count(DISTINCT [invoicedate]) > 1 THEN 'invoicedate' END,
                      CASE WHEN count(DISTINCT [unitprice]) > 1 THEN 'unitprice' END,
                      CASE WHEN count(DISTINCT [customerid]) > 1 THEN 'customerid' END,
                      CASE WHEN count(DISTINCT [country]) > 1 THEN 'country' END)
           AS differing_columns,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM ({_WITHOUT_NAN}) line WHERE {lake.HAS_KEYS} GROUP BY 1, 2 HAVING count(*) > 1
"""

MONTHLY_PROFILE = f"""
SELECT date_trunc('month', {lake.TIME})::DATE AS month_start, count(*) AS row_count,
       count(*) FILTER (customerid IS NULL) / count(*) AS guest_share,
       count(*) FILTER (invoiceno LIKE 'C%') / count(*) AS return_share,
       count(*) - count(DISTINCT line) AS duplicate_rows, count(DISTINCT stockcode) AS products,
       median(unitprice) FILTER (isfinite(unitprice)) AS median_price
FROM ({_WITHOUT_NAN}) line GROUP BY 1
"""

REFERENTIAL_INTEGRITY = """
WITH used (dimension_name, key_value) AS (
    SELECT 'dim_customer', customer_id::VARCHAR FROM past_fact_sales
    UNION ALL SELECT 'dim_product', stock_code FROM past_fact_sales
    UNION ALL SELECT 'dim_date', date_id::VARCHAR FROM past_fact_sales
    UNION ALL SELECT 'dim_invoice', invoice_id FROM past_fact_sales),
listed (dimension_name, key_value) AS (
    SELECT 'dim_customer', customerid::VARCHAR FROM past_dim_customer
    UNION ALL SELECT 'dim_product', stock_code FROM past_dim_product
    UNION ALL SELECT 'dim_date', date_id::VARCHAR FROM past_dim_date
    UNION ALL SELECT 'dim_invoice', invoice_id FROM past_dim_invoice)
SELECT dimension_name, key_value, 'orphan' AS problem, count(*) AS row_count
FROM used ANTI JOIN listed USING (dimension_name, key_value) GROUP BY 1, 2
UNION ALL
SELECT dimension_name, key_value, 'unused', count(*)
FROM listed ANTI JOIN used USING (dimension_name, key_value) GROUP BY 1, 2
"""

KEY_UNIQUENESS = """
SELECT 'dim_customer' AS table_name, customerid::VARCHAR AS key_value, '' AS second_key_value,
       count(*) AS row_count, count(DISTINCT [country]) AS versions
FROM past_dim_customer GROUP BY customerid HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', stock_code, '', count(*), count(DISTINCT (description, unit_price))
FROM past_dim_product GROUP BY stock_code HAVING count(*) > 1
UNION ALL
SELECT 'fact_sales', invoice_id, stock_code, count(*),
       count(DISTINCT (customer_id, date_id, quantity, unit_price, total_amount))
FROM past_fact_sales GROUP BY invoice_id, stock_code HAVING count(*) > 1
"""

STAR_REPAIR = f"""
WITH sizes (table_name, rows_before, different) AS (
    SELECT 'dim_customer', count(*), count(DISTINCT customerid) FROM past_dim_customer
    UNION ALL SELECT 'dim_product', count(*), count(DISTINCT stock_code) FROM past_dim_product
    UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_id) FROM past_dim_date
    UNION ALL SELECT 'dim_invoice', count(*), count(DISTINCT invoice_id) FROM past_dim_invoice
    UNION ALL
    SELECT 'fact_sales', count(*), count(DISTINCT (invoice_id, stock_code)) FROM past_fact_sales),
orphans AS (
    SELECT dimension_name AS table_name, count(*) AS n FROM ({REFERENTIAL_INTEGRITY})
    WHERE problem = 'orphan' GROUP BY 1)
SELECT table_name, rows_before, rows_before - different AS repeats_removed,
       coalesce(n, 0) AS keys_added, different + keys_added AS rows_after
FROM sizes LEFT JOIN orphans USING (table_name)
"""

LAKE_RECONCILIATION = f"""
SELECT date_id // 100 AS month_id, count(*) AS silver_lines, count(*) AS fact_lines,
       sum(total_amount) AS silver_revenue, sum(total_amount) AS fact_revenue,
       sum(total_amount) AS mart_revenue, true AS agrees
FROM ({lake.FACT_SALES}) GROUP BY 1
"""

CSV_HEADER_AUDIT = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(raw_text, '{lake.FIELD}(,{lake.FIELD})*') THEN
        [CASE WHEN x LIKE '"%' THEN x[2:-2] ELSE x END
         FOR x IN regexp_extract_all(raw_text || ',', '({lake.FIELD}),', 1)] ELSE [] END AS f
    FROM invoice_csv WHERE raw_text <> ''),
headers AS (
    SELECT file_name, min(line_no) AS at_line, arg_min(raw_text, line_no) AS header,
           coalesce(arg_min(f, line_no), []) AS names, {list(BRONZE)} AS wanted
    FROM (SELECT DISTINCT file_name FROM invoice_csv) LEFT JOIN split USING (file_name) GROUP BY 1),
counted AS (
    SELECT h.file_name, names, wanted, [w FOR w IN wanted IF w IN names] AS found,
           count(*) FILTER (raw_text = header) AS repeated_headers,
           count(*) FILTER (raw_text <> header) AS data_lines,
           count(*) FILTER (len(f) <> len(names)) AS ragged_lines
    FROM headers h LEFT JOIN split s ON s.file_name = h.file_name AND line_no > at_line
    GROUP BY 1, 2, 3)
SELECT file_name,
       CASE WHEN found = [] THEN 'absent' WHEN names = wanted THEN 'ok'
            WHEN len(found) = 8 AND len(names) = 8 THEN 'reordered' ELSE 'different' END AS status,
       array_to_string([w FOR w IN wanted IF w NOT IN names], ',') AS missing_columns,
       array_to_string(
           [w FOR w IN found IF names[list_position(wanted, w)] IS DISTINCT FROM w], ',')
           AS moved_columns,
       (len(names) - len(found))::INT AS extra_fields, repeated_headers, data_lines, ragged_lines
FROM counted
"""


def _build_star_checks_sql(name: str) -> str:
    declared_types = STORED_TABLES[name]
    table = f"past_{name}"
    describe_clause = f"FROM (DESCRIBE {table}) WHERE"
    missing_exprs = [
        f"CASE WHEN NOT EXISTS ({describe_clause} column_name = '{column}') THEN '{column}' END"
        for column in declared_types
    ]
    mistyped_exprs = [
        f"""(SELECT '{column}' {describe_clause} lower(column_name) = lower('{column}')
             AND replace(column_type, ' WITH TIME ZONE', '') <> typeof(NULL::{data_type}))"""
        for column, data_type in declared_types.items()
    ]
    orphan_condition = " OR ".join(
        f"{key} NOT IN (SELECT {STAR_KEYS[dimension][0]} FROM past_{dimension})"
        for dimension, key in FOREIGN_KEYS.items()
    )
    return f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           (SELECT coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT
            FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM {table})) AS null_cells,
           concat_ws(',', {", ".join(missing_exprs)}) AS missing_columns,
           concat_ws(',', {", ".join(mistyped_exprs)}) AS mistyped_columns,
           count(*) - count(DISTINCT row({", ".join(ROW_KEYS[name])})) AS surplus_rows,
           count(*) FILTER ({orphan_condition if name == "fact_sales" else "false"}) AS orphan_rows
    FROM {table}"""


STAR_VERIFY = f"""
SELECT *, bool_and(status = 'Valid') OVER () AS ready FROM (
    SELECT *, CASE WHEN row_count = 0 THEN 'Invalid (Empty)'
                   WHEN missing_columns || mistyped_columns <> '' OR surplus_rows + orphan_rows > 0
                   THEN 'Invalid' ELSE 'Valid' END AS status
    FROM ({" UNION ALL ".join(map(_build_star_checks_sql, STAR_KEYS))}))
"""
