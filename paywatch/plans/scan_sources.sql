-- Row, NULL-key, repeated-key and exact-copy counts of the four payment sources.
WITH checks AS (
  SELECT 'payment_transactions' AS t, count(*) AS rows, count(*) FILTER (txn_id IS NULL) AS null_key,
    (SELECT count(*) FROM payment_transactions WHERE txn_id IN
       (SELECT txn_id FROM payment_transactions GROUP BY 1 HAVING count(*) > 1)) AS repeated_key,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_transactions)) AS exact_copies
  FROM payment_transactions
  UNION ALL
  SELECT 'gateway_reports', count(*), count(*) FILTER (token IS NULL),
    (SELECT count(*) FROM gateway_reports WHERE token IN (SELECT token FROM gateway_reports GROUP BY 1 HAVING count(*) > 1)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gateway_reports))
  FROM gateway_reports
  UNION ALL
  SELECT 'order_sites', count(*), count(*) FILTER (ID IS NULL),
    (SELECT count(*) FROM order_sites WHERE ID IN (SELECT ID FROM order_sites GROUP BY 1 HAVING count(*) > 1)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_sites))
  FROM order_sites
  UNION ALL
  SELECT 'recurring_orders', count(*), count(*) FILTER (RecurringOrderId IS NULL),
    (SELECT count(*) FROM recurring_orders WHERE RecurringOrderId IN
       (SELECT RecurringOrderId FROM recurring_orders GROUP BY 1 HAVING count(*) > 1)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM recurring_orders))
  FROM recurring_orders
)
SELECT t AS "table", c AS "check", CAST(n AS BIGINT) AS n
FROM checks UNPIVOT (n FOR c IN (rows, null_key, repeated_key, exact_copies))
