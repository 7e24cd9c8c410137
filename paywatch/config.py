"""Business constants of the payment funnels, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FunnelConfig:
    # Ledger transaction type codes: receipt (capture) and authorization.
    receipt_type: int = 0
    auth_type: int = 7
    # A TRY receipt below this amount is the small shipping capture.
    shipping_cutoff: float = 10.0
    # PayPal full captures later than this many whole minutes after the
    # order's first receipt are post-purchase upsells.
    upsell_delay_minutes: int = 20
    # Storefront codes of the subscription shop.
    subscription_site_parts: tuple[int, ...] = (10, 12)
    # Zone whose calendar defines "yesterday" and the deep dive's dates.
    report_zone: str = "Asia/Jerusalem"
    # Traffic-light thresholds in percentage points (inclusive), and the
    # trend threshold for the overall rate (strict).
    red_delta: float = -3.0
    yellow_delta: float = -1.0
    trend_delta: float = -0.5
    # Time bucket that splits one order's receipts for the running-maximum
    # scan, so a single very busy order is spread over many tasks.
    scan_chunk: str = "minute"


DEFAULT_CONFIG = FunnelConfig()

# Payment method and provider labels produced by the classification.
CREDIT_CARD = "Credit Card"
APPLE_PAY = "Apple Pay"
PAYPAL = "PayPal"
GATEWAY = "Spreedly"
METHODS = (CREDIT_CARD, APPLE_PAY, PAYPAL)

# Stage labels.
AUTH_ORIGINAL = "AUTH_ORIGINAL"
AUTH_MODIFIED = "AUTH_MODIFIED"
CAPTURE_SHIPPING = "CAPTURE_SHIPPING"
CAPTURE_FOLLOW_UP = "CAPTURE_FOLLOW_UP"
CAPTURE_FULL = "CAPTURE_FULL"
CAPTURE_POST_PURCHASE = "CAPTURE_POST_PURCHASE"

# Funnels of the daily report, in report column order, and the short codes of
# its per-method rate columns.
FUNNELS = ("TryAuth", "TryShip", "Buy", "Sub")
METRIC_CODES = (("Overall", "Overall"), ("CC", CREDIT_CARD), ("AP", APPLE_PAY), ("PP", PAYPAL))

# Period labels of the daily report (sort order 1..4) and the deep dive's
# alternative label for the seven-day period.
P1_PREVIOUS_MONTH = "P1. Previous month"
P2_MTD = "P2. MTD (excl yesterday)"
P3_LAST_7D = "P3. Last 7d"
P3_DEEP = "P3. 7d ended before yesterday"
P4_YESTERDAY = "P4. Yesterday"
STANDARD_PERIODS = (P1_PREVIOUS_MONTH, P2_MTD, P3_LAST_7D, P4_YESTERDAY)

# Short period names used by the monitoring board, keyed by report label.
PERIOD_SHORT_NAMES = {
    P4_YESTERDAY: "Yesterday",
    P3_LAST_7D: "Last 7d",
    P2_MTD: "MTD",
    P1_PREVIOUS_MONTH: "Prev month",
}
REQUIRED_SHORT_NAMES = ("Yesterday", "Last 7d", "MTD", "Prev month")
