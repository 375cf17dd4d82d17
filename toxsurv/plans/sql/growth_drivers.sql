WITH @visit_labels@,
kept AS (
  SELECT 'poisoning' AS scope, drug_class AS cls, year FROM v WHERE is_intoxication AND year IS NOT NULL AND drug_class IS NOT NULL
  UNION ALL
  SELECT 'mental_health' AS scope, mental_health_class AS cls, year FROM v
  WHERE is_mental_health AND year IS NOT NULL AND mental_health_class IS NOT NULL
),
@trend_metrics@
SELECT m.scope AS analysis, m.cls AS class, m.total_cases, m.mean_yoy_growth,
  coalesce(m.mean_yoy_growth > CASE WHEN m.scope = 'poisoning' THEN 10 ELSE 5 END, false) AS is_high_growth,
  m.total_cases > q.p75 AS is_high_volume, q.p50 AS median_volume
FROM metrics m JOIN (
  SELECT scope, quantile_cont(total_cases, 0.75) AS p75, quantile_cont(total_cases, 0.5) AS p50 FROM metrics GROUP BY scope
) q ON q.scope = m.scope
