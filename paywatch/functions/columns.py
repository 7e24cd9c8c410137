"""Column expressions for classifying payment attempts.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from paywatch.config import (
    APPLE_PAY, AUTH_ORIGINAL, CAPTURE_FOLLOW_UP, CAPTURE_SHIPPING, CREDIT_CARD, DEFAULT_CONFIG,
    GATEWAY, PAYPAL, FunnelConfig,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payment_method(ec_type="EcType") -> Column:
    """PayPal if the lower-cased label contains 'paypal', Apple Pay if it
    contains 'applepay', otherwise (NULL included) Credit Card."""
    e = F.lower(_col(ec_type))
    return (F.when(e.contains("paypal"), F.lit(PAYPAL))
            .when(e.contains("applepay"), F.lit(APPLE_PAY))
            .otherwise(F.lit(CREDIT_CARD)))


def provider(ec_type="EcType") -> Column:
    """PayPal for PayPal labels, otherwise the card gateway."""
    e = F.lower(_col(ec_type))
    return F.when(e.contains("paypal"), F.lit(PAYPAL)).otherwise(F.lit(GATEWAY))


def reconciled_outcome(gateway_text="gw_succeeded", ledger="IsSuccessful") -> Column:
    """The gateway's exact 'True'/'False' wins; anything else falls back to the
    ledger's three-valued outcome (which may stay NULL)."""
    g = _col(gateway_text)
    return (F.when(g == "True", F.lit(True))
            .when(g == "False", F.lit(False))
            .otherwise(_col(ledger)))


def fraud_flag(message="gw_message") -> Column:
    """True when the gateway message mentions fraud in any case; never NULL."""
    return F.coalesce(F.lower(_col(message)), F.lit("")).contains("fraud")


def try_stage(gw_sub_type="gw_sub_type", txn_type="TransactionType", amount="Sum",
              cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """Gateway stage label if present, else derived from type and amount."""
    t = _col(txn_type)
    derived = (F.when(t == cfg.auth_type, F.lit(AUTH_ORIGINAL))
               .when((t == cfg.receipt_type) & (_col(amount) < F.lit(cfg.shipping_cutoff)),
                     F.lit(CAPTURE_SHIPPING))
               .otherwise(F.lit(CAPTURE_FOLLOW_UP)))
    return F.coalesce(_col(gw_sub_type), derived)


def countable(method="pmt_method", succeeded="succeeded", fraud="fraud_flag") -> Column:
    """An attempt that belongs in a denominator: anything but a card attempt
    that a fraud rule blocked (fraud-flagged and not successful)."""
    return ((_col(method) != CREDIT_CARD) | _col(succeeded) | ~_col(fraud)).eqNullSafe(True)


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0 (NULL counts as 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def rate(n, d) -> Column:
    """Percentage 100 * n / d rounded half up to two decimals; NULL when d is 0
    or NULL.  Multiplying first keeps exact ties exact: 23 of 160 is 14.38."""
    return F.round(F.try_divide(F.lit(100.0) * _col(n).cast("double"), _col(d).cast("double")), 2)


def wall_clock(value) -> Column:
    """A zone-less timestamp from a date, datetime or text.  A plain datetime
    literal would carry the session's time zone into comparisons."""
    return F.lit(str(value)).cast("timestamp_ntz")


_UNIT_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000}


def start_of(unit: str, time="TransactionTime") -> Column:
    """Start of the minute, hour, day, week or month of a zone-less timestamp.
    `date_trunc` would take it through the session's time zone, where an hour
    may be missing or come twice."""
    t = _col(time)
    if unit in _UNIT_MICROS:
        return F.timestamp_add("MICROSECOND", -F.pmod(micros(t), F.lit(_UNIT_MICROS[unit])), t)
    day = F.to_date(t)
    return (day if unit == "day" else F.trunc(day, unit)).cast("timestamp_ntz")


def country(code="CountryCode") -> Column:
    """Trimmed upper-case country code; '(unknown)' if there is none."""
    c = F.upper(F.trim(_col(code)))
    return F.when(c.isNull() | (c == ""), F.lit("(unknown)")).otherwise(c)


_ID_OFFSET = Decimal(2 ** 63)
_ID_SPAN = Decimal(10 ** 20)


def micros(time="TransactionTime") -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", wall_clock("1970-01-01 00:00:00"), _col(time))


def attempt_key(time="TransactionTime", txn_id="txn_id") -> Column:
    """Total order of an order's attempts (time, then ledger id) as one
    DECIMAL(38,0): microseconds * 10^20 + (id + 2^63).  A scalar key keeps
    min/max over attempts in hash aggregation."""
    d = "decimal(38,0)"
    return (micros(time).cast(d) * F.lit(_ID_SPAN).cast(d)
            + (_col(txn_id).cast(d) + F.lit(_ID_OFFSET).cast(d))).cast(d)
