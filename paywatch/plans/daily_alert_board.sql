-- Yesterday against the last seven days per complete report run, funnel and
-- rate, with level, trend and the funnel's yesterday total.
WITH named AS (
  SELECT *, CASE Period WHEN 'P4. Yesterday' THEN 'Yesterday' WHEN 'P3. Last 7d' THEN 'Last 7d'
                        WHEN 'P2. MTD (excl yesterday)' THEN 'MTD' WHEN 'P1. Previous month' THEN 'Prev month'
                        ELSE Period END AS period_name
  FROM published_reports
  QUALIFY row_number() OVER (PARTITION BY report_date, Period ORDER BY loaded_at DESC) = 1
),
complete AS (
  SELECT report_date FROM named WHERE period_name IN ('Yesterday', 'Last 7d', 'MTD', 'Prev month')
  GROUP BY 1 HAVING count(DISTINCT period_name) = 4
),
picked AS (
  SELECT * FROM named WHERE period_name IN ('Yesterday', 'Last 7d') AND report_date IN (SELECT * FROM complete)
  QUALIFY row_number() OVER (PARTITION BY report_date, period_name ORDER BY loaded_at DESC) = 1
),
long AS (
  SELECT report_date, period_name, split_part(col, '_', 1) AS funnel, split_part(col, '_', 2) AS metric, value
  FROM picked UNPIVOT INCLUDE NULLS (value FOR col IN (
    TryAuth_Total, TryAuth_Overall, TryAuth_CC, TryAuth_AP, TryAuth_PP,
    TryShip_Total, TryShip_Overall, TryShip_CC, TryShip_AP, TryShip_PP,
    Buy_Total, Buy_Overall, Buy_CC, Buy_AP, Buy_PP, Sub_Total, Sub_Overall, Sub_CC, Sub_AP, Sub_PP))
),
pairs AS (
  SELECT y.report_date, y.funnel, y.metric, y.value AS yesterday, w.value AS last_7d,
         round(y.value - w.value, 2) AS delta_pp
  FROM long y JOIN long w ON y.report_date = w.report_date AND y.funnel = w.funnel AND y.metric = w.metric
  WHERE y.period_name = 'Yesterday' AND w.period_name = 'Last 7d' AND y.metric <> 'Total'
)
SELECT p.report_date, p.funnel, p.metric, p.yesterday, p.last_7d, p.delta_pp,
  CASE WHEN delta_pp IS NULL THEN NULL WHEN delta_pp <= -3 THEN 'red' WHEN delta_pp <= -1 THEN 'yellow'
       ELSE 'green' END AS level,
  CASE WHEN delta_pp IS NULL OR p.metric <> 'Overall' THEN NULL WHEN delta_pp < -0.5 THEN 'red'
       ELSE 'green' END AS trend,
  CAST(t.value AS BIGINT) AS yesterday_total
FROM pairs p LEFT JOIN long t ON t.report_date = p.report_date AND t.funnel = p.funnel
  AND t.metric = 'Total' AND t.period_name = 'Yesterday'
