WITH @visit_labels@, @dispensing_labels@,
cm AS (SELECT _ym AS m, count(*) AS n FROM v WHERE basic_case AND _ym IS NOT NULL GROUP BY _ym),
bm AS (SELECT year_month AS m, count(*) AS n FROM d WHERE drug_class = 'benzodiazepine' AND year_month IS NOT NULL GROUP BY year_month)
SELECT 'cases' AS series, count(*) AS n_months, avg(n) AS mean_per_month, min(n) AS min_per_month, max(n) AS max_per_month FROM cm
UNION ALL
SELECT 'benzodiazepine_dispensings', count(*), avg(n), min(n), max(n) FROM bm
