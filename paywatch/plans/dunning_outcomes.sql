-- Subscription orders by first known billing attempt number and month of
-- their first eligible receipt: orders, charged orders, succeeded orders.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions),
attempt_no AS (
  SELECT RecurringOrderId AS OrderID, min(AttemptsAmount) AS attempt_number
  FROM recurring_orders GROUP BY 1 HAVING min(AttemptsAmount) IS NOT NULL
),
receipts AS (
  SELECT l.OrderID, min(CAST(l.TransactionTime AS DATE)) AS d,
    bool_or(coalesce(CASE WHEN g.Succeeded = 'True' THEN true WHEN g.Succeeded = 'False' THEN false
                          ELSE l.IsSuccessful END, false)) AS ok
  FROM ledger l LEFT JOIN gateway_reports g ON l.OrchestratorToken = g.token
  WHERE l.TransactionType = 0 AND l.Sum > 0 GROUP BY l.OrderID
)
SELECT a.attempt_number, CAST(date_trunc('month', r.d) AS DATE) AS month, count(*) AS orders,
  count(r.d) AS charged_orders, count(*) FILTER (r.ok) AS succeeded_orders
FROM attempt_no a LEFT JOIN receipts r USING (OrderID)
GROUP BY 1, 2
