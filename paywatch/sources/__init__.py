"""Readers and writers for the payment tables and report histories."""

from paywatch.sources.tables import (
    LEDGER_SCHEMA, GATEWAY_SCHEMA, ORDER_SITES_SCHEMA, RECURRING_SCHEMA, REPORT_SCHEMA,
    PaymentSources, read_table,
)

__all__ = [
    "LEDGER_SCHEMA", "GATEWAY_SCHEMA", "ORDER_SITES_SCHEMA", "RECURRING_SCHEMA", "REPORT_SCHEMA",
    "PaymentSources", "read_table",
]
