WITH @visit_labels@,
kept AS (SELECT 'all' AS scope, drug_class AS cls, year FROM v WHERE is_intoxication AND year IS NOT NULL AND drug_class IS NOT NULL),
@trend_metrics@,
long AS (
  SELECT 'total_cases' AS metric, cls, CAST(total_cases AS DOUBLE) AS value FROM metrics
  UNION ALL SELECT 'mean_cases', cls, mean_cases FROM metrics
  UNION ALL SELECT 'mean_yoy_growth', cls, mean_yoy_growth FROM metrics
  UNION ALL SELECT 'cagr', cls, cagr FROM metrics
)
SELECT metric, cls AS drug_class, value,
  CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, cls) AS INTEGER) AS rank
FROM long
