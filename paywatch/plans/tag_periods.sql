-- TRY orders tagged with every daily period of {report_date} holding their first date.
WITH y AS (SELECT DATE '{report_date}' AS y),
periods AS (
  SELECT 'P1. Previous month' AS period, CAST(date_trunc('month', y - INTERVAL 1 MONTH) AS DATE) AS d_start,
         CAST(date_trunc('month', y) - INTERVAL 1 DAY AS DATE) AS d_end, 1 AS sort_order FROM y
  UNION ALL SELECT 'P2. MTD (excl yesterday)', CAST(date_trunc('month', y) AS DATE), CAST(y - INTERVAL 1 DAY AS DATE), 2 FROM y
  UNION ALL SELECT 'P3. Last 7d', CAST(y - INTERVAL 7 DAY AS DATE), CAST(y - INTERVAL 1 DAY AS DATE), 3 FROM y
  UNION ALL SELECT 'P4. Yesterday', y, y, 4 FROM y
),
firsts AS (
  SELECT OrderID, min(CAST(TransactionTime AS DATE)) AS first_date
  FROM payment_transactions WHERE TransactionType IN (0, 7) AND Sum > 0
  GROUP BY OrderID HAVING bool_or(TransactionType = 7)
)
SELECT f.OrderID, f.first_date, p.period, p.sort_order
FROM firsts f JOIN periods p ON f.first_date BETWEEN p.d_start AND p.d_end
