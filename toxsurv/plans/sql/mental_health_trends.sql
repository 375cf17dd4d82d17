WITH @visit_labels@,
kept AS (SELECT 'all' AS scope, mental_health_class AS cls, year FROM v
         WHERE is_mental_health AND year IS NOT NULL AND mental_health_class IS NOT NULL),
@trend_metrics@
SELECT scope, cls AS mental_health_class, total_cases, mean_cases, mean_yoy_growth, cagr, rank FROM summary
