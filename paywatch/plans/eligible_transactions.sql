-- Distinct TRY-eligible ledger rows: receipts and authorizations with a positive amount.
SELECT DISTINCT * FROM payment_transactions WHERE TransactionType IN (0, 7) AND Sum > 0
