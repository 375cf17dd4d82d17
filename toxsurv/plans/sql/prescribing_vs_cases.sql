WITH @visit_labels@, @dispensing_labels@, @annual_ddd@,
r AS (SELECT year, ddd_per_1000_day FROM ann WHERE drug_class = 'benzodiazepine'),
c AS (SELECT year, count(*) AS n_cases FROM v WHERE basic_class = 'benzodiazepine' AND year IS NOT NULL GROUP BY year)
SELECT coalesce(r.year, c.year) AS year, 'benzodiazepine' AS drug_class, r.ddd_per_1000_day, c.n_cases
FROM r FULL OUTER JOIN c ON r.year = c.year
