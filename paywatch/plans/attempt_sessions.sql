-- Checkout sessions: an order's eligible attempts split where more than 30
-- minutes pass between consecutive attempts.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions WHERE TransactionType IN (0, 7) AND Sum > 0),
txns AS (
  SELECT l.txn_id, l.OrderID, l.TransactionTime,
    bool_or(coalesce(CASE WHEN g.Succeeded = 'True' THEN true WHEN g.Succeeded = 'False' THEN false
                          ELSE l.IsSuccessful END, false)) AS ok
  FROM ledger l LEFT JOIN gateway_reports g ON l.OrchestratorToken = g.token GROUP BY 1, 2, 3
),
marked AS (
  SELECT *, CASE WHEN lag(TransactionTime) OVER w IS NULL
                   OR TransactionTime > lag(TransactionTime) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM txns WINDOW w AS (PARTITION BY OrderID ORDER BY TransactionTime, txn_id)
),
numbered AS (
  SELECT *, CAST(sum(new_session) OVER (PARTITION BY OrderID ORDER BY TransactionTime, txn_id
                                         ROWS UNBOUNDED PRECEDING) AS INT) AS session_no
  FROM marked
)
SELECT OrderID, session_no, min(TransactionTime) AS session_start, max(TransactionTime) AS session_end,
       count(*) AS attempts, bool_or(ok) AS succeeded
FROM numbered GROUP BY OrderID, session_no
