-- Required short period names that a report date lacks.
WITH names AS (
  SELECT DISTINCT report_date,
    CASE Period WHEN 'P4. Yesterday' THEN 'Yesterday' WHEN 'P3. Last 7d' THEN 'Last 7d'
                WHEN 'P2. MTD (excl yesterday)' THEN 'MTD' WHEN 'P1. Previous month' THEN 'Prev month'
                ELSE Period END AS period_name
  FROM published_reports
),
required AS (
  SELECT * FROM (SELECT DISTINCT report_date FROM published_reports),
                (VALUES ('Yesterday'), ('Last 7d'), ('MTD'), ('Prev month')) v(period_name)
)
SELECT * FROM required EXCEPT SELECT * FROM names
