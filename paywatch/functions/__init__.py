"""Column expressions shared by the operators (all JVM built-ins)."""

from paywatch.functions.columns import (
    payment_method, provider, reconciled_outcome, fraud_flag, try_stage, rate, countable,
    attempt_key, flag,
)

__all__ = [
    "payment_method", "provider", "reconciled_outcome", "fraud_flag", "try_stage", "rate",
    "countable", "attempt_key", "flag",
]
