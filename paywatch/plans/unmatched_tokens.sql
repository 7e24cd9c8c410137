-- Tokens seen on only one side of the ledger/gateway reconciliation.
SELECT OrchestratorToken AS token, 'ledger_only' AS side, min(CAST(TransactionTime AS DATE)) AS event_date
FROM payment_transactions
WHERE OrchestratorToken IS NOT NULL AND OrchestratorToken <> ''
  AND OrchestratorToken NOT IN (SELECT token FROM gateway_reports)
GROUP BY 1
UNION ALL
SELECT token, 'gateway_only', min(CAST(CreatedAt AS DATE))
FROM gateway_reports
WHERE token NOT IN (SELECT OrchestratorToken FROM payment_transactions WHERE OrchestratorToken IS NOT NULL)
GROUP BY 1
