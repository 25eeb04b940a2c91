"""Business rules for invoices and customers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Placeholder for missing descriptions, invoice number prefix for returns,
# and exclusive spend thresholds for the medium- and high-value customer segments.
NO_DESCRIPTION = "NO DESCRIPTION"
RETURN_PREFIX = "C"
MEDIUM_VALUE_SPEND = 500
HIGH_VALUE_SPEND = 1000


def is_return_invoice(invoice: Column) -> Column:
    """Check whether the invoice number has the return prefix (case-sensitive, no trimming)."""
    return invoice.startswith(RETURN_PREFIX)


def invoice_type(invoice: Column) -> Column:
    """Classify an invoice as 'Return' or 'Regular'."""
    return when(is_return_invoice(invoice), "Return").otherwise("Regular")


def is_sale(invoice: Column, quantity: Column) -> Column:
    """Check whether a raw line item is a sale: a positive quantity on a regular invoice."""
    return (quantity > 0) & ~is_return_invoice(invoice)


def is_return(invoice: Column, quantity: Column) -> Column:
    """Check whether a raw line item is a return: a negative quantity on a return invoice.

    A negative quantity on a regular invoice is a write-off.
    """
    return (quantity < 0) & is_return_invoice(invoice)


def spend_segment_sql(
    spend_col: str,
    medium_threshold: float = MEDIUM_VALUE_SPEND,
    high_threshold: float = HIGH_VALUE_SPEND,
) -> str:
    """Build the spend segment expression as a SQL string, usable in a persistent view."""
    rounded_spend = f"round(round({spend_col}, 6), 2)"
    return (
        f"CASE WHEN {rounded_spend} > {high_threshold} THEN 'High Value' "
        f"WHEN {rounded_spend} > {medium_threshold} THEN 'Medium Value' ELSE 'Low Value' END"
    )


def spend_segment(spend_col: str) -> Column:
    """Assign a customer segment based on spend rounded to cents."""
    return expr(spend_segment_sql(spend_col))
