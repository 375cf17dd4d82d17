WITH @visit_labels@,
f_kept AS (SELECT facility_id, year * 12 + month - 1 AS m FROM v
           WHERE is_intoxication AND year IS NOT NULL AND month IS NOT NULL AND facility_id IS NOT NULL),
f_months AS (SELECT unnest(range((SELECT min(m) FROM f_kept), (SELECT max(m) FROM f_kept) + 1)) AS m),
f_counts AS (
  SELECT f.facility_id, t.m, (SELECT count(*) FROM f_kept k WHERE k.facility_id = f.facility_id AND k.m = t.m) AS n_cases
  FROM (SELECT DISTINCT facility_id FROM f_kept) f, f_months t
),
f_limits AS (
  SELECT a.facility_id, a.m, a.n_cases, avg(b.n_cases) AS expected, avg(b.n_cases) + 3 * stddev_pop(b.n_cases) AS upper_limit, count(b.m) AS k
  FROM f_counts a LEFT JOIN f_counts b ON b.facility_id = a.facility_id AND b.m BETWEEN a.m - 12 AND a.m - 1
  GROUP BY a.facility_id, a.m, a.n_cases
)
SELECT facility_id, CAST((m // 12) * 100 + m % 12 + 1 AS VARCHAR) AS year_month, n_cases,
  CASE WHEN k = 12 THEN expected END AS expected, CASE WHEN k = 12 THEN upper_limit END AS upper_limit,
  k = 12 AND n_cases > upper_limit + 0.001 AS is_alert
FROM f_limits
