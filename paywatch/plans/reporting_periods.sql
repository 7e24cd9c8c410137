-- The four daily periods of every report date of the delivered runs.
WITH y AS (SELECT DISTINCT report_date AS y FROM published_reports)
SELECT y AS report_date, 'P1. Previous month' AS period, CAST(date_trunc('month', y - INTERVAL 1 MONTH) AS DATE) AS d_start,
       CAST(date_trunc('month', y) - INTERVAL 1 DAY AS DATE) AS d_end, 1 AS sort_order FROM y
UNION ALL SELECT y, 'P2. MTD (excl yesterday)', CAST(date_trunc('month', y) AS DATE), CAST(y - INTERVAL 1 DAY AS DATE), 2 FROM y
UNION ALL SELECT y, 'P3. Last 7d', CAST(y - INTERVAL 7 DAY AS DATE), CAST(y - INTERVAL 1 DAY AS DATE), 3 FROM y
UNION ALL SELECT y, 'P4. Yesterday', y, y, 4 FROM y
