WITH @visit_labels@,
c AS (SELECT patient_id, year, year * 12 + month AS m, coalesce(basic_intent, 'Not recorded') AS intent FROM v
      WHERE basic_case AND presentation_date IS NOT NULL AND patient_id IS NOT NULL
        AND patient_id <> 'MB-0000000000000000000000000000000000000000000000000000000000000000'),
e AS (SELECT DISTINCT patient_id, year, m, intent FROM c UNION SELECT patient_id, year, m, 'All' FROM c),
n AS (SELECT *, (SELECT min(c.m) - e.m FROM c WHERE c.patient_id = e.patient_id AND c.m BETWEEN e.m + 1 AND e.m + 12) AS wait FROM e)
SELECT intent, year, count(*) AS n_episodes, count(wait) AS n_repeated, 100.0 * count(wait) / count(*) AS pct_repeated,
  avg(wait) AS mean_months, year < 2025 AS is_complete
FROM n GROUP BY intent, year
