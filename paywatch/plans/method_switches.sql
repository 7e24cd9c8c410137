-- Orders whose eligible attempts use more than one method: first and last
-- method, and whether the last attempt succeeded.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions),
rows AS (
  SELECT l.txn_id, l.OrderID, l.TransactionTime,
    CASE WHEN lower(l.EcType) LIKE '%paypal%' THEN 'PayPal'
         WHEN lower(l.EcType) LIKE '%applepay%' THEN 'Apple Pay' ELSE 'Credit Card' END AS m,
    bool_or(coalesce(CASE WHEN g.Succeeded = 'True' THEN true WHEN g.Succeeded = 'False' THEN false
                          ELSE l.IsSuccessful END, false)) AS ok
  FROM ledger l LEFT JOIN gateway_reports g ON l.OrchestratorToken = g.token
  WHERE l.TransactionType IN (0, 7) AND l.Sum > 0
  GROUP BY 1, 2, 3, 4
),
orders AS (
  SELECT OrderID, count(DISTINCT m) AS methods,
    first(m ORDER BY TransactionTime, txn_id) AS from_method,
    last(m ORDER BY TransactionTime, txn_id) AS to_method,
    last(ok ORDER BY TransactionTime, txn_id) AS ended_ok
  FROM rows GROUP BY OrderID
)
SELECT from_method, to_method, count(*) AS orders, count(*) FILTER (ended_ok) AS ended_ok
FROM orders WHERE methods > 1 GROUP BY 1, 2
