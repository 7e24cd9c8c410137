-- Orders with a positive-amount authorization, with their distinct eligible
-- attempts and authorizations.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions)
SELECT OrderID, count(*) AS n_eligible, count(*) FILTER (TransactionType = 7) AS n_auth
FROM ledger WHERE TransactionType IN (0, 7) AND Sum > 0
GROUP BY OrderID HAVING count(*) FILTER (TransactionType = 7) > 0
