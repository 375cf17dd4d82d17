WITH @dispensing_labels@,
rows_ AS (SELECT 'all' AS level, CAST(NULL AS INTEGER) AS year, * EXCLUDE (year) FROM d
          UNION ALL SELECT 'year' AS level, year, * EXCLUDE (year) FROM d)
SELECT level, year, count(*) AS n_dispensings, count(DISTINCT pid) AS n_patients,
  count_if(is_benzodiazepine) AS n_benzodiazepine, count_if(is_z_drug) AS n_z_drug, count_if(is_opioid) AS n_opioid,
  count_if(is_antidepressant) AS n_antidepressant, count_if(is_stimulant) AS n_stimulant,
  count_if(is_psychotropic) AS n_psychotropic, avg(age_years) AS mean_age, median(age_years) AS median_age,
  CASE WHEN count(sex) > 0 THEN count_if(sex = 'F') / count(sex) END AS prop_female
FROM rows_ GROUP BY level, year
