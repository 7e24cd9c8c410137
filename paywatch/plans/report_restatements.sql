-- First and last delivered Overall per funnel for keys delivered twice or more
-- (values wrapped in a struct so a NULL in the chosen delivery is kept).
WITH k AS (
  SELECT report_date, Period, count(*) AS deliveries,
    arg_min(struct_pack(v := TryAuth_Overall), loaded_at).v AS fa, arg_max(struct_pack(v := TryAuth_Overall), loaded_at).v AS la,
    arg_min(struct_pack(v := TryShip_Overall), loaded_at).v AS fs, arg_max(struct_pack(v := TryShip_Overall), loaded_at).v AS ls,
    arg_min(struct_pack(v := Buy_Overall), loaded_at).v AS fb, arg_max(struct_pack(v := Buy_Overall), loaded_at).v AS lb,
    arg_min(struct_pack(v := Sub_Overall), loaded_at).v AS fu, arg_max(struct_pack(v := Sub_Overall), loaded_at).v AS lu
  FROM published_reports GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT report_date, Period, 'TryAuth' AS funnel, deliveries, fa AS first_overall, la AS last_overall,
       round(la - fa, 2) AS change FROM k
UNION ALL SELECT report_date, Period, 'TryShip', deliveries, fs, ls, round(ls - fs, 2) FROM k
UNION ALL SELECT report_date, Period, 'Buy', deliveries, fb, lb, round(lb - fb, 2) FROM k
UNION ALL SELECT report_date, Period, 'Sub', deliveries, fu, lu, round(lu - fu, 2) FROM k
