"""Incremental table updates from new, corrected and voided line items, without a full rebuild."""
