-- Payment method and provider of every distinct ledger row.
SELECT DISTINCT txn_id,
  CASE WHEN lower(EcType) LIKE '%paypal%' THEN 'PayPal'
       WHEN lower(EcType) LIKE '%applepay%' THEN 'Apple Pay' ELSE 'Credit Card' END AS pmt_method,
  CASE WHEN lower(EcType) LIKE '%paypal%' THEN 'PayPal' ELSE 'Spreedly' END AS provider
FROM payment_transactions
