-- Stage of every (TRY-eligible attempt, report) pair before history rules.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions WHERE TransactionType IN (0, 7) AND Sum > 0)
SELECT l.txn_id, g.CreatedAt AS report_created_at,
  coalesce(g.Metadata_sub_transaction_type,
    CASE WHEN l.TransactionType = 7 THEN 'AUTH_ORIGINAL' WHEN l.Sum < 10 THEN 'CAPTURE_SHIPPING'
         ELSE 'CAPTURE_FOLLOW_UP' END) AS sub_type
FROM ledger l LEFT JOIN gateway_reports g ON l.OrchestratorToken = g.token
