-- The ten most frequent normalised decline messages per payment method.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions WHERE TransactionType IN (0, 7) AND Sum > 0),
pairs AS (
  SELECT CASE WHEN lower(l.EcType) LIKE '%paypal%' THEN 'PayPal'
              WHEN lower(l.EcType) LIKE '%applepay%' THEN 'Apple Pay' ELSE 'Credit Card' END AS pmt_method,
    coalesce(left(lower(trim(g.Message, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), 100),
             '(none)') AS reason,
    CASE WHEN g.Succeeded = 'True' THEN true WHEN g.Succeeded = 'False' THEN false ELSE l.IsSuccessful END AS ok
  FROM ledger l JOIN gateway_reports g ON l.OrchestratorToken = g.token
),
counted AS (SELECT pmt_method, reason, count(*) AS failures FROM pairs WHERE ok = false GROUP BY 1, 2)
SELECT pmt_method, CAST(rank AS INT) AS rank, reason, failures
FROM (SELECT *, row_number() OVER (PARTITION BY pmt_method ORDER BY failures DESC, reason) AS rank FROM counted)
WHERE rank <= 10
