"""Independent DuckDB SQL reference queries that tests use to validate the Spark profiling jobs."""

_WITHOUT_NAN = """
SELECT * REPLACE (CASE WHEN NOT isnan(unitprice) THEN unitprice END AS unitprice,
                  CASE WHEN NOT isnan(customerid) THEN customerid END AS customerid)
FROM sheet_rows
"""

COLUMN_COUNTS = f"""
SELECT unnest(['invoiceno', 'stockcode', 'description', 'quantity', 'invoicedate', 'unitprice',
               'customerid', 'country']) AS column_name,
       unnest(range(1, 9))::INT AS ordinal,
       unnest(['string', 'string', 'string', 'bigint', 'timestamp', 'double', 'double', 'string'])
           AS data_type,
       row_count, row_count - unnest(known) AS missing_count, unnest(different) AS distinct_count
FROM (SELECT count(*) AS row_count,
             [count(invoiceno), count(stockcode), count(description), count(quantity),
              count(invoicedate), count(unitprice), count(customerid), count(country)] AS known,
             [count(DISTINCT invoiceno), count(DISTINCT stockcode), count(DISTINCT description),
              count(DISTINCT quantity), count(DISTINCT invoicedate), count(DISTINCT unitprice),
              count(DISTINCT customerid), count(DISTINCT country)] AS different
      FROM ({_WITHOUT_NAN}))
"""

DATASET_OVERVIEW = f"""
SELECT column_name, ordinal, data_type,
       CASE data_type WHEN 'string' THEN 'categorical' WHEN 'timestamp' THEN 'other'
            ELSE 'numeric' END AS family,
       row_count, 8 AS column_count, missing_count
FROM ({COLUMN_COUNTS})
"""

MISSING_PATTERNS = f"""
SELECT coalesce(array_to_string(gaps, ','), '') AS missing_columns,
       len(gaps)::INT AS missing_count, count(*) AS row_count
FROM (SELECT list_where(
          ['invoiceno', 'stockcode', 'description', 'quantity', 'invoicedate', 'unitprice',
           'customerid', 'country'],
          [invoiceno IS NULL, stockcode IS NULL, description IS NULL, quantity IS NULL,
           invoicedate IS NULL, unitprice IS NULL, customerid IS NULL, country IS NULL]) AS gaps
      FROM ({_WITHOUT_NAN}))
GROUP BY gaps
"""

DUPLICATE_ROWS = f"""
SELECT coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) AS distinct_rows,
       row_count - distinct_rows AS duplicate_rows, count(*) FILTER (copies > 1) AS repeated_groups
FROM (SELECT *, count(*) AS copies FROM ({_WITHOUT_NAN}) GROUP BY ALL)
"""

DUPLICATES_BY_COLUMN = f"""
SELECT column_name, distinct_count,
       row_count - distinct_count - least(missing_count, 1) AS duplicate_count
FROM ({COLUMN_COUNTS})
"""

# One row per spreadsheet row and numeric column; x is the value if finite, otherwise null.
NUMBERS = """
SELECT invoiceno, stockcode, column_name, CASE WHEN isfinite(raw) THEN raw END AS x
FROM (SELECT invoiceno, stockcode, unnest(['quantity', 'unitprice', 'customerid']) AS column_name,
             unnest([quantity::DOUBLE, unitprice, customerid]) AS raw FROM sheet_rows)
"""

IMPUTED_NUMBERS = f"""
SELECT * FROM (
    SELECT * REPLACE (coalesce(x, median(x) OVER (PARTITION BY column_name)) AS x)
    FROM ({NUMBERS}))
WHERE x IS NOT NULL
"""

# Subtract the column minimum, as DuckDB's stddev and correlation lose precision on large values.
SHIFTED_BY_MIN = "x - min(x) OVER (PARTITION BY column_name) AS shifted"

DESCRIBE_NUMERIC = f"""
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value,
       stddev_samp(shifted) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM unnest(['quantity', 'unitprice', 'customerid']) names(column_name)
LEFT JOIN (SELECT *, {SHIFTED_BY_MIN} FROM ({NUMBERS})) USING (column_name) GROUP BY 1
"""

VALUE_COUNTS = """
SELECT column_name, value_text, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (SELECT unnest(['invoiceno', 'stockcode', 'description', 'country']) AS column_name,
             unnest([invoiceno, stockcode, description, country]) AS value_text FROM sheet_rows)
WHERE value_text IS NOT NULL GROUP BY 1, 2
"""

TOP_VALUES = f"""
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value_text)::INT
           AS rank_no,
       value_text, row_count
FROM ({VALUE_COUNTS}) QUALIFY rank_no <= 10
"""

IMPUTE_MISSING = f"""
WITH modes AS (SELECT column_name AS c, value_text AS fill FROM ({TOP_VALUES}) WHERE rank_no = 1),
medians AS (SELECT column_name AS c, median_value AS fill FROM ({DESCRIBE_NUMERIC}))
SELECT coalesce(invoiceno, (SELECT fill FROM modes WHERE c = 'invoiceno')) AS invoiceno,
       coalesce(stockcode, (SELECT fill FROM modes WHERE c = 'stockcode')) AS stockcode,
       coalesce(description, (SELECT fill FROM modes WHERE c = 'description')) AS description,
       coalesce(quantity, (SELECT fill FROM medians WHERE c = 'quantity')) AS quantity,
       invoicedate,
       CASE WHEN isfinite(unitprice) THEN unitprice
            ELSE (SELECT fill FROM medians WHERE c = 'unitprice') END AS unitprice,
       CASE WHEN isfinite(customerid) THEN customerid
            ELSE (SELECT fill FROM medians WHERE c = 'customerid') END AS customerid,
       coalesce(country, (SELECT fill FROM modes WHERE c = 'country')) AS country
FROM sheet_rows
"""

IMPUTE_BY_PRODUCT = """
WITH texts AS (
    SELECT stockcode, description AS usual_text FROM invoice_lines WHERE description IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY count(*) DESC, description) = 1),
prices AS (
    SELECT stockcode, median(unitprice) AS usual_price FROM invoice_lines
    WHERE unitprice > 0 AND isfinite(unitprice) GROUP BY 1)
SELECT invoiceno, stockcode, coalesce(l.description, usual_text) AS description, quantity,
       invoicedate,
       CASE WHEN NOT isnan(l.unitprice) THEN l.unitprice ELSE usual_price END AS unitprice,
       customerid, country, l.description IS NULL AND usual_text IS NOT NULL AS description_filled,
       coalesce(isnan(l.unitprice), true) AND usual_price IS NOT NULL AS price_filled
FROM invoice_lines l LEFT JOIN texts USING (stockcode) LEFT JOIN prices USING (stockcode)
"""

HISTOGRAM_AUTO = f"""
WITH filled AS ({IMPUTED_NUMBERS}),
shapes AS (
    SELECT column_name, min(x) AS low, max(x) - min(x) AS span, count(*) AS n,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS box,
           CASE WHEN span = 0 THEN 1 ELSE greatest(
               ceil(log2(n) + 1), CASE WHEN box > 0 THEN ceil(span * cbrt(n) / (2 * box)) END)
           END::BIGINT AS bin_total
    FROM filled GROUP BY 1),
binned AS (
    SELECT *, CASE WHEN span = 0 THEN 1
                   ELSE least(1 + floor(bin_total * (x - low) / span), bin_total)
              END::BIGINT AS bin_no
    FROM filled JOIN shapes USING (column_name))
SELECT column_name, bin_no, bin_total, low + (bin_no - 1) * span / bin_total AS bin_low,
       low + bin_no * span / bin_total AS bin_high, count(*) AS row_count
FROM binned GROUP BY ALL
"""

QUANTITY_HISTOGRAM = f"""
WITH filled AS (
    SELECT x, min(x) OVER () AS low, max(x) OVER () - min(x) OVER () AS span
    FROM ({IMPUTED_NUMBERS}) WHERE column_name = 'quantity'),
bins AS (SELECT low, span, unnest(range(1, 31))::INT AS bin_no FROM filled GROUP BY 1, 2),
placed AS (
    SELECT x,
           CASE WHEN span = 0 THEN 1 ELSE least(1 + floor(30 * (x - low) / span), 30) END AS place
    FROM filled)
SELECT bin_no, low + (bin_no - 1) * span / 30 AS bin_low, low + bin_no * span / 30 AS bin_high,
       count(x) AS row_count
FROM bins LEFT JOIN placed ON place = bin_no GROUP BY ALL
"""

_OUTLIER_SIDE = """CASE WHEN x < q1 - 1.5 * (q3 - q1) - 0.000001 THEN 'low'
                WHEN x > q3 + 1.5 * (q3 - q1) + 0.000001 THEN 'high' END AS side"""

_WITH_OUTLIER_SIDE = f"""
SELECT *, {_OUTLIER_SIDE} FROM (
    SELECT *, quantile_cont(x, 0.25) OVER whole AS q1, quantile_cont(x, 0.75) OVER whole AS q3
    FROM ({IMPUTED_NUMBERS}) WINDOW whole AS (PARTITION BY column_name))
"""

BOXPLOT_STATS = f"""
SELECT column_name, q1, median(x) AS median_value, q3,
       min(x) FILTER (side IS NULL) AS whisker_low, max(x) FILTER (side IS NULL) AS whisker_high,
       count(*) FILTER (side = 'low') AS outliers_low,
       count(*) FILTER (side = 'high') AS outliers_high
FROM ({_WITH_OUTLIER_SIDE}) GROUP BY ALL
"""

OUTLIER_ROWS = f"""
SELECT column_name, invoiceno, stockcode, x AS outlier_value, side
FROM ({_WITH_OUTLIER_SIDE}) WHERE side IS NOT NULL
"""

PRICE_OUTLIER_LINES = f"""
SELECT invoiceno, stockcode, x AS unitprice, q1, q3, {_OUTLIER_SIDE}
FROM (SELECT invoiceno, stockcode, unitprice AS x,
             quantile_cont(unitprice, 0.25) OVER product AS q1,
             quantile_cont(unitprice, 0.75) OVER product AS q3
      FROM invoice_lines WHERE stockcode IS NOT NULL AND unitprice > 0 AND isfinite(unitprice)
      WINDOW product AS (PARTITION BY stockcode))
WHERE side IS NOT NULL
"""

# Pairwise correlations over a CTE named `numbers`, which the enclosing query must define.
_CORRELATIONS = """
firsts AS (
    SELECT *, unnest(['quantity', 'unitprice', 'customerid']) AS column_x,
           unnest([quantity, unitprice, customerid]) AS x FROM numbers),
pairs AS (
    SELECT column_x, x, unnest(['quantity', 'unitprice', 'customerid']) AS column_y,
           unnest([quantity, unitprice, customerid]) AS y FROM firsts)
SELECT column_x, column_y,
       CASE WHEN max(dx) > 0 AND max(dy) > 0 THEN corr(dx, dy) END AS correlation,
       count(*) AS row_count
FROM (SELECT *, x - min(x) OVER (PARTITION BY column_x) AS dx,
             y - min(y) OVER (PARTITION BY column_y) AS dy FROM pairs)
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2
"""

CORRELATION_MATRIX = f"WITH numbers AS ({IMPUTE_MISSING}), {_CORRELATIONS}"

_MEAN_RANK = """CASE WHEN {0} IS NOT NULL THEN
    (rank() OVER (ORDER BY {0}) + count(*) OVER (ORDER BY {0})) / 2 END AS {0}"""

RANK_CORRELATION = f"""
WITH numbers AS (
    SELECT {", ".join(map(_MEAN_RANK.format, ["quantity", "unitprice", "customerid"]))}
    FROM ({IMPUTE_MISSING})),
{_CORRELATIONS}
"""

FEED_DRIFT = """
WITH cells AS (
    SELECT is_new, unnest(['quantity', 'unitprice']) AS column_name,
           unnest([quantity::DOUBLE, unitprice]) AS x
    FROM (SELECT false AS is_new, quantity, unitprice FROM invoice_lines
          UNION ALL SELECT true, quantity, unitprice FROM invoice_feed)),
gaps AS (
    SELECT column_name, count(*) FILTER (NOT is_new) OVER whole AS count_before,
           count(*) FILTER (is_new) OVER whole AS count_after,
           abs(count(*) FILTER (NOT is_new) OVER so_far / nullif(count_before, 0)
               - count(*) FILTER (is_new) OVER so_far / nullif(count_after, 0)) AS statistic,
           CASE WHEN statistic IS NOT NULL THEN x END AS at_value
    FROM cells WHERE isfinite(x)
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY x))
SELECT * FROM gaps
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY statistic DESC, at_value) = 1
"""

NORMALITY_JARQUE_BERA = f"""
WITH centred AS (
    SELECT column_name, shifted - avg(shifted) OVER (PARTITION BY column_name) AS d
    FROM (SELECT column_name, {SHIFTED_BY_MIN} FROM ({IMPUTED_NUMBERS}))),
moments AS (
    SELECT column_name, count(*) AS n, nullif(avg(d ^ 2), 0) AS m2, avg(d ^ 3) AS m3,
           avg(d ^ 4) AS m4
    FROM centred GROUP BY 1)
SELECT column_name, n AS value_count, m3 / m2 ^ 1.5 AS skewness, m4 / m2 ^ 2 - 3 AS excess_kurtosis,
       n / 6 * (skewness ^ 2 + excess_kurtosis ^ 2 / 4) AS statistic,
       CASE WHEN exp(-statistic / 2) < 1e-300 THEN 0 ELSE exp(-statistic / 2) END AS p_value
FROM moments
"""
