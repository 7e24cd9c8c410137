-- Latest delivery per (report date, label) reshaped to one row per funnel and metric.
WITH latest AS (
  SELECT * FROM published_reports
  QUALIFY row_number() OVER (PARTITION BY report_date, Period ORDER BY loaded_at DESC) = 1
),
named AS (
  SELECT *, CASE Period WHEN 'P4. Yesterday' THEN 'Yesterday' WHEN 'P3. Last 7d' THEN 'Last 7d'
                        WHEN 'P2. MTD (excl yesterday)' THEN 'MTD' WHEN 'P1. Previous month' THEN 'Prev month'
                        ELSE Period END AS period_name FROM latest
),
casted AS (SELECT report_date, period_name, CAST(TryAuth_Total AS DOUBLE) AS TryAuth_Total, CAST(TryAuth_Overall AS DOUBLE) AS TryAuth_Overall, CAST(TryAuth_CC AS DOUBLE) AS TryAuth_CC, CAST(TryAuth_AP AS DOUBLE) AS TryAuth_AP,
    CAST(TryAuth_PP AS DOUBLE) AS TryAuth_PP, CAST(TryShip_Total AS DOUBLE) AS TryShip_Total, CAST(TryShip_Overall AS DOUBLE) AS TryShip_Overall, CAST(TryShip_CC AS DOUBLE) AS TryShip_CC,
    CAST(TryShip_AP AS DOUBLE) AS TryShip_AP, CAST(TryShip_PP AS DOUBLE) AS TryShip_PP, CAST(Buy_Total AS DOUBLE) AS Buy_Total, CAST(Buy_Overall AS DOUBLE) AS Buy_Overall,
    CAST(Buy_CC AS DOUBLE) AS Buy_CC, CAST(Buy_AP AS DOUBLE) AS Buy_AP, CAST(Buy_PP AS DOUBLE) AS Buy_PP, CAST(Sub_Total AS DOUBLE) AS Sub_Total,
    CAST(Sub_Overall AS DOUBLE) AS Sub_Overall, CAST(Sub_CC AS DOUBLE) AS Sub_CC, CAST(Sub_AP AS DOUBLE) AS Sub_AP, CAST(Sub_PP AS DOUBLE) AS Sub_PP
  FROM named)
SELECT report_date, period_name, split_part(col, '_', 1) AS funnel, split_part(col, '_', 2) AS metric, value
FROM casted UNPIVOT INCLUDE NULLS (value FOR col IN (
    TryAuth_Total, TryAuth_Overall, TryAuth_CC, TryAuth_AP, TryAuth_PP,
    TryShip_Total, TryShip_Overall, TryShip_CC, TryShip_AP, TryShip_PP,
    Buy_Total, Buy_Overall, Buy_CC, Buy_AP, Buy_PP,
    Sub_Total, Sub_Overall, Sub_CC, Sub_AP, Sub_PP))
