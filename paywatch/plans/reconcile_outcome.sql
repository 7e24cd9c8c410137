-- Every distinct ledger row with each gateway report of its token (or none)
-- and the reconciled outcome.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions)
SELECT l.txn_id, l.OrderID, g.CreatedAt AS report_created_at,
       CASE WHEN g.Succeeded = 'True' THEN true WHEN g.Succeeded = 'False' THEN false
            ELSE l.IsSuccessful END AS succeeded
FROM ledger l LEFT JOIN gateway_reports g ON l.OrchestratorToken = g.token
