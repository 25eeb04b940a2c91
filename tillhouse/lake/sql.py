"""Independent DuckDB SQL reference implementation of the layers, used to test the Spark jobs."""

# Strictly parse the invoicedate column as a timestamp.
TIME = r"""CASE WHEN regexp_full_match(invoicedate, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d')
                 AND substr(invoicedate, 7, 4) <> '0000'
                THEN try_strptime(invoicedate, '%d/%m/%Y %H:%M') END"""

HAS_KEYS = "invoiceno IS NOT NULL AND stockcode IS NOT NULL AND customerid IS NOT NULL"

FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

# CSV lines excluding blanks and headers. `f` holds the unquoted fields if there are exactly eight.
CSV_FIELDS = f"""
SELECT *, CASE WHEN regexp_full_match(raw_text, '{FIELD}(,{FIELD}){{7}}') THEN
    [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
     FOR x IN regexp_extract_all(raw_text || ',', '({FIELD}),', 1)] END AS f
FROM invoice_csv
WHERE raw_text NOT IN
    ('', 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country')
"""

CSV_VERDICTS = rf"""
SELECT *, CASE
    WHEN f IS NULL THEN 'bad_layout'
    WHEN NOT regexp_full_match(f[4], '[+-]?\d+')
      OR f[4] IS NOT NULL AND try_cast(f[4] AS INT) IS NULL THEN 'bad_quantity'
    WHEN NOT regexp_full_match(f[6], '[+-]?\d+(\.\d+)?') THEN 'bad_price'
    WHEN NOT regexp_full_match(f[7], '[+-]?\d+')
      OR f[7] IS NOT NULL AND try_cast(f[7] AS BIGINT) IS NULL THEN 'bad_customer'
    END AS reason
FROM ({CSV_FIELDS})
"""

# The first eight silver columns, derived from a raw row.
STANDARD_COLUMNS = f"""
    invoiceno AS InvoiceNo, stockcode AS StockCode,
    coalesce(description, 'NO DESCRIPTION') AS Description, coalesce(quantity, 0) AS Quantity,
    {TIME} AS InvoiceDate,
    CASE WHEN NOT isnan(unitprice) THEN unitprice ELSE 0 END AS UnitPrice,
    customerid AS CustomerID, country AS Country"""

RANKED_LINES = f"""
SELECT *, row_number() OVER (
    PARTITION BY InvoiceNo, StockCode
    ORDER BY Quantity DESC, UnitPrice DESC, Description, InvoiceDate NULLS LAST, CustomerID,
             Country NULLS LAST) AS place
FROM (SELECT {STANDARD_COLUMNS} FROM invoice_lines WHERE {HAS_KEYS})
"""

SILVER = f"""
SELECT * EXCLUDE (place), Quantity * UnitPrice AS TotalAmount
FROM ({RANKED_LINES}) WHERE place = 1 AND Quantity > 0 AND UnitPrice > 0
"""

DIM_CUSTOMER = f"SELECT DISTINCT CustomerID, Country FROM ({SILVER})"

DIM_PRODUCT = f"""
SELECT DISTINCT StockCode AS stock_code, Description AS description, UnitPrice AS unit_price
FROM ({SILVER})
"""

DIM_DATE = f"""
SELECT d AS full_date, strftime(d, '%Y%m%d')::INT AS date_id,
       (dayofweek(d) + 1)::INT AS day_of_week, dayname(d) AS day_name, day(d)::INT AS day_of_month,
       dayofyear(d)::INT AS day_of_year, weekofyear(d)::INT AS week_of_year, month(d)::INT AS month,
       monthname(d) AS month_name, quarter(d)::INT AS quarter, year(d)::INT AS year
FROM (SELECT DISTINCT InvoiceDate::DATE AS d FROM ({SILVER}) WHERE InvoiceDate IS NOT NULL)
"""

DIM_INVOICE = f"""
SELECT DISTINCT InvoiceNo AS invoice_id,
       CASE WHEN InvoiceNo LIKE 'C%' THEN 'Return' ELSE 'Regular' END AS invoice_type
FROM ({SILVER})
"""

FACT_COLUMNS = """
    InvoiceNo AS invoice_id, CustomerID AS customer_id, StockCode AS stock_code,
    strftime(InvoiceDate, '%Y%m%d')::INT AS date_id, Quantity AS quantity, UnitPrice AS unit_price,
    TotalAmount AS total_amount"""

FACT_SALES = f"SELECT {FACT_COLUMNS} FROM ({SILVER}) WHERE InvoiceDate IS NOT NULL"

# Mart queries over any table, view or CTE named `silver`.
SUMMARY_OF_SILVER = """
SELECT Country, date_trunc('month', InvoiceDate)::TIMESTAMP AS Month,
       count(DISTINCT InvoiceNo) AS TotalOrders, sum(TotalAmount) AS Revenue,
       Revenue / TotalOrders AS AverageOrderValue
FROM silver WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
"""

METRICS_OF_SILVER = """
SELECT CustomerID, Country, count(DISTINCT InvoiceNo) AS PurchaseFrequency,
       sum(TotalAmount) AS TotalSpend, TotalSpend / PurchaseFrequency AS AvgOrderValue,
       max(InvoiceDate) AS LastPurchaseDate
FROM silver GROUP BY 1, 2
"""

SALES_SUMMARY = f"WITH silver AS ({SILVER}) {SUMMARY_OF_SILVER}"

CUSTOMER_METRICS = f"WITH silver AS ({SILVER}) {METRICS_OF_SILVER}"

# Customer segment template; {0} is the spend expression.
SEGMENT = """CASE WHEN round({0}, 2) > 1000 THEN 'High Value'
                  WHEN round({0}, 2) > 500 THEN 'Medium Value' ELSE 'Low Value' END"""
