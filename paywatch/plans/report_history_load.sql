-- Latest delivery per report date and standard period label.
SELECT * FROM published_reports
WHERE Period IN ('P1. Previous month', 'P2. MTD (excl yesterday)', 'P3. Last 7d', 'P4. Yesterday')
QUALIFY row_number() OVER (PARTITION BY report_date, Period ORDER BY loaded_at DESC) = 1
