-- (Distinct ledger row, report) pairs by day, method and kind of
-- disagreement between the gateway and the ledger.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions),
pairs AS (
  SELECT CAST(l.TransactionTime AS DATE) AS txn_date,
    CASE WHEN lower(l.EcType) LIKE '%paypal%' THEN 'PayPal'
         WHEN lower(l.EcType) LIKE '%applepay%' THEN 'Apple Pay' ELSE 'Credit Card' END AS pmt_method,
    CASE WHEN g.Succeeded = 'True' AND l.IsSuccessful = false THEN 'gateway_true_ledger_false'
         WHEN g.Succeeded = 'False' AND l.IsSuccessful = true THEN 'gateway_false_ledger_true'
         WHEN g.Succeeded IN ('True', 'False') AND l.IsSuccessful IS NULL THEN 'gateway_clear_ledger_null'
         WHEN g.Succeeded IS NULL OR g.Succeeded NOT IN ('True', 'False') THEN 'gateway_unclear' END AS kind
  FROM ledger l JOIN gateway_reports g ON l.OrchestratorToken = g.token
)
SELECT txn_date, pmt_method, kind, count(*) AS n FROM pairs WHERE kind IS NOT NULL GROUP BY 1, 2, 3
