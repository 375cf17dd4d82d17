WITH @visit_labels@,
kept AS (SELECT 'all' AS scope, drug_class AS cls, year FROM v WHERE is_intoxication AND year IS NOT NULL AND drug_class IS NOT NULL),
@trend_metrics@
SELECT a.cls AS drug_class, a.year, a.n_cases, r.rank
FROM annual a JOIN (
  SELECT cls, CAST(row_number() OVER (ORDER BY sum(n_cases) DESC, cls) AS INTEGER) AS rank FROM annual GROUP BY cls
) r ON r.cls = a.cls
WHERE r.rank <= 8
