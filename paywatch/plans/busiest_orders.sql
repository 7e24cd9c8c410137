-- The 20 orders with the most distinct ledger rows.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, OrderID) AS INT) AS rank, OrderID,
       count(*) AS attempts, count(*) FILTER (TransactionType = 7) AS auths,
       min(TransactionTime) AS first_time, max(TransactionTime) AS last_time,
       round(100.0 * count(*) / (SELECT count(*) FROM ledger), 4) AS share
FROM ledger GROUP BY OrderID ORDER BY count(*) DESC, OrderID LIMIT 20
