-- BUY/SUB receipt pairs dated from the start of the month before {report_date}'s month to {report_date}.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions WHERE TransactionType = 0 AND Sum > 0),
rows AS (
  SELECT l.txn_id, g.CreatedAt AS report_created_at, CAST(l.TransactionTime AS DATE) AS txn_date,
    coalesce(g.Metadata_order_type, CASE WHEN s.ID IS NOT NULL THEN 'SUB' END, 'BUY') AS order_type,
    coalesce(g.Metadata_sub_transaction_type, 'CAPTURE_FULL') AS sub_type
  FROM ledger l LEFT JOIN gateway_reports g ON l.OrchestratorToken = g.token
  LEFT JOIN (SELECT ID FROM order_sites WHERE SitePart IN (10, 12)) s ON s.ID = l.OrderID
)
SELECT * FROM rows WHERE order_type IN ('BUY', 'SUB')
  AND txn_date BETWEEN CAST(date_trunc('month', DATE '{report_date}' - INTERVAL 1 MONTH) AS DATE)
                   AND DATE '{report_date}'
