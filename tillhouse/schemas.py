"""Data lake table schemas: column names and types, in storage order."""

from collections.abc import Mapping

BRONZE = {
    "InvoiceNo": "string",
    "StockCode": "string",
    "Description": "string",
    "Quantity": "int",
    "InvoiceDate": "string",
    "UnitPrice": "double",
    "CustomerID": "bigint",
    "Country": "string",
}

FEED = {
    "feed_id": "bigint",
    "batch_no": "int",
    "received_at": "timestamp",
    **{name.lower(): data_type for name, data_type in BRONZE.items()},
}

# The analysts' spreadsheet has the export's columns, with native timestamps and numeric IDs.
SHEET = {
    **BRONZE,
    "Quantity": "bigint",
    "InvoiceDate": "timestamp",
    "CustomerID": "double",
}

SILVER = {**BRONZE, "InvoiceDate": "timestamp", "TotalAmount": "double"}

DIM_CUSTOMER = {"CustomerID": "bigint", "Country": "string"}

DIM_PRODUCT = {"stock_code": "string", "description": "string", "unit_price": "double"}

DIM_DATE = {
    "full_date": "date",
    "date_id": "int",
    "day_of_week": "int",
    "day_name": "string",
    "day_of_month": "int",
    "day_of_year": "int",
    "week_of_year": "int",
    "month": "int",
    "month_name": "string",
    "quarter": "int",
    "year": "int",
}

DIM_INVOICE = {"invoice_id": "string", "invoice_type": "string"}

FACT_SALES = {
    "invoice_id": "string",
    "customer_id": "bigint",
    "stock_code": "string",
    "date_id": "int",
    "quantity": "int",
    "unit_price": "double",
    "total_amount": "double",
}

SALES_SUMMARY = {
    "Country": "string",
    "Month": "timestamp",
    "TotalOrders": "bigint",
    "Revenue": "double",
    "AverageOrderValue": "double",
}

CUSTOMER_METRICS = {
    "CustomerID": "bigint",
    "Country": "string",
    "PurchaseFrequency": "bigint",
    "TotalSpend": "double",
    "AvgOrderValue": "double",
    "LastPurchaseDate": "timestamp",
}

CUSTOMER_SEGMENTS = {
    "CustomerID": "bigint",
    "PurchaseFrequency": "bigint",
    "TotalSpend": "double",
    "CustomerSegment": "string",
}

ORDER_TOTALS = {
    "InvoiceNo": "string",
    **DIM_CUSTOMER,
    "TotalAmount": "double",
    "InvoiceDate": "timestamp",
}

PRODUCT_MONTHS = {
    **{name: SILVER[name] for name in ("StockCode", "Description", "UnitPrice")},
    "Month": "timestamp",
}

_AUDIT_COLUMNS = {"created_date": "timestamp"}

STORED_TABLES = {
    "silver": SILVER,
    "dim_customer": DIM_CUSTOMER | _AUDIT_COLUMNS,
    "dim_product": DIM_PRODUCT | _AUDIT_COLUMNS,
    "dim_date": DIM_DATE | _AUDIT_COLUMNS,
    "dim_invoice": DIM_INVOICE | _AUDIT_COLUMNS,
    "fact_sales": FACT_SALES | _AUDIT_COLUMNS,
    "sales_summary": SALES_SUMMARY,
    "customer_metrics": CUSTOMER_METRICS,
}

# An invoice line is identified by its invoice and its product.
LINE_KEY = ["InvoiceNo", "StockCode"]
FACT_KEY = ["invoice_id", "stock_code"]

# Business keys of the star schema tables. Dimensions precede the fact table that references them.
STAR_KEYS = {
    "dim_customer": ["CustomerID"],
    "dim_product": ["stock_code"],
    "dim_date": ["date_id"],
    "dim_invoice": ["invoice_id"],
    "fact_sales": FACT_KEY,
}

# The columns that uniquely identify a row in each table.
ROW_KEYS = {
    "silver": LINE_KEY,
    **STAR_KEYS,
    "dim_customer": list(DIM_CUSTOMER),
    "dim_product": list(DIM_PRODUCT),
    "sales_summary": ["Country", "Month"],
    "customer_metrics": ["CustomerID", "Country"],
}

# The column to sum for each table's total revenue.
AMOUNT_COLUMNS = {
    "silver": "TotalAmount",
    "fact_sales": "total_amount",
    "sales_summary": "Revenue",
    "customer_metrics": "TotalSpend",
}

# The fact table's foreign key to each dimension.
FOREIGN_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "stock_code",
    "dim_date": "date_id",
    "dim_invoice": "invoice_id",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
