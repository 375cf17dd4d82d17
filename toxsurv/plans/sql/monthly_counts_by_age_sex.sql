WITH @dispensing_labels@
SELECT year_month, drug_class,
  CASE WHEN age_years BETWEEN 0 AND 17 THEN '0-17' WHEN age_years BETWEEN 18 AND 34 THEN '18-34'
       WHEN age_years BETWEEN 35 AND 54 THEN '35-54' WHEN age_years BETWEEN 55 AND 74 THEN '55-74'
       WHEN age_years BETWEEN 75 AND 150 THEN '75+' ELSE 'Unknown' END AS age_group,
  sex, count(*) AS n_prescriptions, count(DISTINCT pid) AS n_patients
FROM d WHERE drug_class IN ('benzodiazepine', 'z_drug') GROUP BY ALL
