-- Card attempts of TRY orders per day and stage, and the share blocked as fraud.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions),
try_orders AS (SELECT DISTINCT OrderID FROM ledger WHERE TransactionType = 7 AND Sum > 0),
pairs AS (
  SELECT CAST(l.TransactionTime AS DATE) AS txn_date,
    coalesce(g.Metadata_sub_transaction_type,
      CASE WHEN l.TransactionType = 7 THEN 'AUTH_ORIGINAL' WHEN l.Sum < 10 THEN 'CAPTURE_SHIPPING'
           ELSE 'CAPTURE_FOLLOW_UP' END) AS sub_type,
    coalesce(lower(g.Message), '') LIKE '%fraud%' AS fraud,
    CASE WHEN g.Succeeded = 'True' THEN true WHEN g.Succeeded = 'False' THEN false ELSE l.IsSuccessful END AS ok
  FROM ledger l LEFT JOIN gateway_reports g ON l.OrchestratorToken = g.token
  WHERE l.TransactionType IN (0, 7) AND l.Sum > 0 AND l.OrderID IN (SELECT OrderID FROM try_orders)
    AND NOT coalesce(lower(l.EcType) LIKE '%paypal%', false)
    AND NOT coalesce(lower(l.EcType) LIKE '%applepay%', false)
)
SELECT txn_date, sub_type, count(*) AS attempts, count(*) FILTER (fraud AND ok IS NOT TRUE) AS fraud_blocked,
  round(count(*) FILTER (fraud AND ok IS NOT TRUE) / count(*) * 100, 2) AS share
FROM pairs GROUP BY 1, 2
