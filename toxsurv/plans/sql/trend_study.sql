WITH @visit_labels@,
kept AS (
  SELECT 'poisoning|all' AS scope, drug_class AS cls, year FROM v WHERE is_intoxication AND year IS NOT NULL AND drug_class IS NOT NULL
  UNION ALL
  SELECT 'poisoning|admitted' AS scope, drug_class AS cls, year FROM v
  WHERE is_intoxication AND year IS NOT NULL AND drug_class IS NOT NULL AND is_admitted
  UNION ALL
  SELECT 'mental_health|all' AS scope, mental_health_class AS cls, year FROM v
  WHERE is_mental_health AND year IS NOT NULL AND mental_health_class IS NOT NULL
),
@trend_metrics@
SELECT split_part(scope, '|', 1) AS analysis, split_part(scope, '|', 2) AS scope, cls AS class, total_cases,
  mean_cases, mean_yoy_growth, cagr, rank
FROM summary
