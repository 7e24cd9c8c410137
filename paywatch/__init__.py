"""paywatch: payment-funnel monitoring as composable Spark DataFrame operators.

The library reconciles a payment ledger with gateway reports, classifies each
attempt from its order's history, collapses retries into order-level outcomes
and reports success rates for the try-before-you-buy, purchase and
subscription funnels by payment method and comparison period.
"""

from paywatch.config import FunnelConfig, DEFAULT_CONFIG

__all__ = ["FunnelConfig", "DEFAULT_CONFIG"]
