WITH @visit_labels@,
kept AS (SELECT 'all' AS scope, mental_health_class AS cls, year FROM v
         WHERE is_intoxication AND is_mental_health AND year IS NOT NULL AND mental_health_class IS NOT NULL),
@trend_metrics@
SELECT cls AS mental_health_class, year, n_cases FROM annual
