-- Fraud flag of every (distinct ledger row, report) pair.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions)
SELECT l.txn_id, g.CreatedAt AS report_created_at, coalesce(lower(g.Message), '') LIKE '%fraud%' AS fraud_flag
FROM ledger l LEFT JOIN gateway_reports g ON l.OrchestratorToken = g.token
