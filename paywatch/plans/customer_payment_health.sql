-- Per customer: orders with an eligible attempt, orders that ever succeeded,
-- orders whose reported attempts all failed on fraud, first and last attempt.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions),
pairs AS (
  SELECT l.OrderID, l.TransactionTime, g.token IS NOT NULL AS reported,
    coalesce(lower(g.Message), '') LIKE '%fraud%' AS fraud,
    CASE WHEN g.Succeeded = 'True' THEN true WHEN g.Succeeded = 'False' THEN false ELSE l.IsSuccessful END AS ok
  FROM ledger l LEFT JOIN gateway_reports g ON l.OrchestratorToken = g.token
  WHERE l.TransactionType IN (0, 7) AND l.Sum > 0
),
orders AS (
  SELECT OrderID, coalesce(bool_or(ok), false) AS ok, bool_or(reported) AS reported,
    bool_and(fraud) FILTER (reported) AS all_fraud,
    min(TransactionTime) AS first_attempt, max(TransactionTime) AS last_attempt
  FROM pairs GROUP BY OrderID
)
SELECT s.CustomerID, count(*) AS orders, count(*) FILTER (o.ok) AS ok_orders,
  count(*) FILTER (NOT o.ok AND o.reported AND coalesce(o.all_fraud, false)) AS fraud_only_orders,
  min(o.first_attempt) AS first_attempt, max(o.last_attempt) AS last_attempt
FROM orders o JOIN order_sites s ON s.ID = o.OrderID
GROUP BY s.CustomerID
