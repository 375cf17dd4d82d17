WITH @visit_labels@,
kept AS (SELECT 'all' AS scope, drug_class AS cls, year FROM v WHERE is_intoxication AND year IS NOT NULL AND drug_class IS NOT NULL),
@trend_metrics@
SELECT cls AS drug_class, year, n_cases FROM annual
