WITH @visit_labels@, @area_flags@, @stratum_rows@, @stratum_metrics@,
kept AS (
  SELECT 'poisoning_all' AS scope, drug_class AS cls, year FROM v WHERE is_intoxication AND year IS NOT NULL AND drug_class IS NOT NULL
  UNION ALL
  SELECT 'poisoning_admitted' AS scope, drug_class AS cls, year FROM v
  WHERE is_intoxication AND year IS NOT NULL AND drug_class IS NOT NULL AND is_admitted
  UNION ALL
  SELECT 'mental_health' AS scope, mental_health_class AS cls, year FROM v
  WHERE is_mental_health AND year IS NOT NULL AND mental_health_class IS NOT NULL
),
@trend_metrics@,
cand AS (
  SELECT scope AS analysis, cls AS name, mean_yoy_growth, total_cases FROM metrics
  UNION ALL
  SELECT dimension, stratum, mean_yoy_growth, total_cases FROM strat WHERE dimension <> 'facility_id' OR n_years > 0
)
SELECT analysis, name, mean_yoy_growth, total_cases FROM (
  SELECT *, row_number() OVER (PARTITION BY analysis ORDER BY mean_yoy_growth DESC NULLS LAST, name) AS r FROM cand
) WHERE r = 1
