-- Whether each TRY-order attempt is the PayPal follow-up capture: a receipt
-- over 10 at the order's latest time of such receipts.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions),
pairs AS (
  SELECT l.*, g.CreatedAt AS report_created_at
  FROM ledger l LEFT JOIN gateway_reports g ON l.OrchestratorToken = g.token
),
try_rows AS (
  SELECT * FROM pairs WHERE TransactionType IN (0, 7) AND Sum > 0
  QUALIFY max(TransactionType) OVER (PARTITION BY OrderID) = 7
)
SELECT r.txn_id, r.report_created_at,
  coalesce(lower(r.EcType) LIKE '%paypal%' AND r.TransactionType = 0 AND r.Sum > 10
           AND r.TransactionTime = (SELECT max(x.TransactionTime) FROM try_rows x WHERE x.OrderID = r.OrderID
                                    AND x.TransactionType = 0 AND x.Sum > 10), false) AS is_followup
FROM try_rows r
