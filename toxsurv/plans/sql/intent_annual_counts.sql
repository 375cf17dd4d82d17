WITH @visit_labels@,
kept AS (SELECT 'all' AS scope, coalesce(basic_intent, 'Not recorded') AS cls, year FROM v WHERE basic_case AND year IS NOT NULL),
@trend_metrics@
SELECT cls AS intent, year, n_cases, 100.0 * n_cases / sum(n_cases) OVER (PARTITION BY year) AS pct_of_year FROM annual
