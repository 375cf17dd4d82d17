WITH @visit_labels@, @dispensing_labels@, @prior_pairs@, @linked@, @scoped_kept@, @trend_metrics@,
h AS (SELECT count(*) AS n_visits, count_if(is_intoxication) AS n_cases, count_if(is_admitted) AS n_admitted FROM v),
common AS (
  SELECT cls FROM annual WHERE scope = 'all' GROUP BY cls ORDER BY sum(n_cases) DESC, cls LIMIT 1
)
SELECT h.n_visits, h.n_cases, CASE WHEN h.n_visits > 0 THEN 100.0 * h.n_cases / h.n_visits END AS pct_cases,
  (SELECT count(*) FROM dispensings) AS n_dispensings,
  CASE WHEN h.n_visits > 0 THEN 100.0 * h.n_admitted / h.n_visits END AS pct_admitted,
  (SELECT pct_linked FROM summary_l) AS pct_linked,
  (SELECT cls FROM summary WHERE scope = 'all' AND rank = 1) AS fastest_growing_class,
  (SELECT cls FROM common) AS most_common_class
FROM h
