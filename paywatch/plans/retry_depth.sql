-- Position of the first successful authorization of each TRY order, by week
-- of the order's first eligible attempt and method of its first authorization.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions),
eligible AS (SELECT * FROM ledger WHERE TransactionType IN (0, 7) AND Sum > 0),
outcomes AS (
  SELECT l.txn_id, l.OrderID, l.TransactionTime, l.EcType,
    bool_or(coalesce(CASE WHEN g.Succeeded = 'True' THEN true WHEN g.Succeeded = 'False' THEN false
                          ELSE l.IsSuccessful END, false)) AS ok
  FROM eligible l LEFT JOIN gateway_reports g ON l.OrchestratorToken = g.token
  WHERE l.TransactionType = 7
  GROUP BY l.txn_id, l.OrderID, l.TransactionTime, l.EcType
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY TransactionTime, txn_id) AS pos FROM outcomes
),
orders AS (
  SELECT r.OrderID,
    CASE WHEN lower(first(r.EcType ORDER BY r.pos)) LIKE '%paypal%' THEN 'PayPal'
         WHEN lower(first(r.EcType ORDER BY r.pos)) LIKE '%applepay%' THEN 'Apple Pay' ELSE 'Credit Card' END AS pmt_method,
    CAST(coalesce(min(r.pos) FILTER (r.ok), 0) AS INT) AS depth
  FROM ranked r GROUP BY r.OrderID
),
firsts AS (SELECT OrderID, min(CAST(TransactionTime AS DATE)) AS first_date FROM eligible GROUP BY OrderID)
SELECT CAST(date_trunc('week', f.first_date) AS DATE) AS week, o.pmt_method, o.depth, count(*) AS orders
FROM orders o JOIN firsts f USING (OrderID)
GROUP BY 1, 2, 3
