-- Tokens reported more than once, with their distinct outcomes.
SELECT token, count(*) AS reports,
  count(DISTINCT Succeeded) + max(CASE WHEN Succeeded IS NULL THEN 1 ELSE 0 END) AS outcomes,
  bool_or(Succeeded = 'True') IS TRUE AND bool_or(Succeeded = 'False') IS TRUE AS conflicting,
  min(CreatedAt) AS first_created, max(CreatedAt) AS last_created
FROM gateway_reports GROUP BY token HAVING count(*) >= 2
