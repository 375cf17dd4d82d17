WITH @visit_labels@, @scoped_kept@, @trend_metrics@
SELECT scope, drug_class, rank, mean_yoy_growth, total_cases,
  CASE WHEN mean_yoy_growth > 10 THEN 'above_10' WHEN mean_yoy_growth < 0 THEN 'below_0' ELSE 'between' END AS band
FROM (
  SELECT scope, cls AS drug_class, mean_yoy_growth, total_cases,
    CAST(row_number() OVER (PARTITION BY scope ORDER BY mean_yoy_growth DESC NULLS LAST, cls) AS INTEGER) AS rank
  FROM metrics
) WHERE rank <= 10
