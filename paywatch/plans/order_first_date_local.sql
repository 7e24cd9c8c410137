-- First eligible attempt date of each TRY order in Asia/Jerusalem.
SELECT OrderID, min(CAST(timezone('Asia/Jerusalem', timezone('UTC', TransactionTime)) AS DATE)) AS first_date
FROM payment_transactions WHERE TransactionType IN (0, 7) AND Sum > 0
GROUP BY OrderID HAVING bool_or(TransactionType = 7)
