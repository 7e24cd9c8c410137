-- Failed (attempt, report) pairs by normalised decline message, type and method.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions),
pairs AS (
  SELECT l.*, g.Message,
    CASE WHEN g.Succeeded = 'True' THEN true WHEN g.Succeeded = 'False' THEN false ELSE l.IsSuccessful END AS succeeded,
    CASE WHEN lower(l.EcType) LIKE '%paypal%' THEN 'PayPal'
         WHEN lower(l.EcType) LIKE '%applepay%' THEN 'Apple Pay' ELSE 'Credit Card' END AS pmt_method,
    coalesce(left(lower(trim(g.Message, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), 100),
             '(none)') AS reason
  FROM ledger l JOIN gateway_reports g ON l.OrchestratorToken = g.token
  WHERE l.TransactionType IN (0, 7) AND l.Sum > 0
)
SELECT reason, TransactionType, pmt_method, count(*) AS failures, count(DISTINCT OrderID) AS orders,
       reason LIKE '%fraud%' AS fraud
FROM pairs WHERE succeeded = false GROUP BY reason, TransactionType, pmt_method
