-- Stage of every TRY-order attempt after the modified-authorization rule,
-- checked with correlated lookups over strictly earlier attempts.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions),
pairs AS (
  SELECT l.*, g.CreatedAt AS report_created_at, g.Metadata_sub_transaction_type AS gw_sub,
    CASE WHEN g.Succeeded = 'True' THEN true WHEN g.Succeeded = 'False' THEN false ELSE l.IsSuccessful END AS succeeded
  FROM ledger l LEFT JOIN gateway_reports g ON l.OrchestratorToken = g.token
),
try_rows AS (
  SELECT * FROM pairs WHERE TransactionType IN (0, 7) AND Sum > 0
  QUALIFY max(TransactionType) OVER (PARTITION BY OrderID) = 7
)
SELECT r.txn_id, r.report_created_at,
  CASE WHEN lower(r.EcType) LIKE '%paypal%' AND r.TransactionType = 7
            AND coalesce(r.gw_sub, 'AUTH_ORIGINAL') = 'AUTH_ORIGINAL'
            AND EXISTS (SELECT 1 FROM try_rows e WHERE e.OrderID = r.OrderID AND e.TransactionType = 7
                        AND e.succeeded = false
                        AND (e.TransactionTime < r.TransactionTime
                             OR (e.TransactionTime = r.TransactionTime AND e.txn_id < r.txn_id)))
            AND r.Sum < (SELECT first(f.Sum ORDER BY f.TransactionTime, f.txn_id) FROM try_rows f
                         WHERE f.OrderID = r.OrderID AND f.TransactionType = 7)
       THEN 'AUTH_MODIFIED'
       ELSE coalesce(r.gw_sub, CASE WHEN r.TransactionType = 7 THEN 'AUTH_ORIGINAL'
            WHEN r.Sum < 10 THEN 'CAPTURE_SHIPPING' ELSE 'CAPTURE_FOLLOW_UP' END) END AS sub_type_final
FROM try_rows r
