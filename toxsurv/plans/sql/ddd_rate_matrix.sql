WITH @dispensing_labels@, @annual_ddd@
SELECT year,
  round_even(max(CASE WHEN drug_class = 'benzodiazepine' THEN ddd_per_1000_day END), 2) AS benzodiazepine,
  round_even(max(CASE WHEN drug_class = 'z_drug' THEN ddd_per_1000_day END), 2) AS z_drug,
  round_even(max(CASE WHEN drug_class = 'opioid' THEN ddd_per_1000_day END), 2) AS opioid,
  round_even(max(CASE WHEN drug_class = 'antidepressant' THEN ddd_per_1000_day END), 2) AS antidepressant,
  round_even(max(CASE WHEN drug_class = 'antipsychotic' THEN ddd_per_1000_day END), 2) AS antipsychotic,
  round_even(max(CASE WHEN drug_class = 'stimulant' THEN ddd_per_1000_day END), 2) AS stimulant
FROM ann GROUP BY year
