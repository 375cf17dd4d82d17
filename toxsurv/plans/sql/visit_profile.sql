WITH @visit_labels@,
r AS (SELECT 'all' AS level, CAST(NULL AS INTEGER) AS yr, * FROM v
      UNION ALL SELECT 'year' AS level, year AS yr, * FROM v WHERE year IS NOT NULL)
SELECT level, yr AS year, count(*) AS n_visits, min(_ym) AS min_year_month, max(_ym) AS max_year_month,
  avg(age_years) AS mean_age, median(age_years) AS median_age, min(age_years) AS min_age, max(age_years) AS max_age,
  count(*) - count(age_years) AS n_age_missing,
  count_if(is_intoxication) AS n_cases, 100.0 * count_if(is_intoxication) / count(*) AS pct_cases,
  count_if(is_mental_health) AS n_mental_health, 100.0 * count_if(is_mental_health) / count(*) AS pct_mental_health,
  count_if(is_admitted) AS n_admitted, 100.0 * count_if(is_admitted) / count(*) AS pct_admitted
FROM r GROUP BY level, yr
