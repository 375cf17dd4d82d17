WITH @dispensing_labels@
SELECT count(*) AS n_dispensings, min(year) AS min_year, max(year) AS max_year, count(DISTINCT pid) AS n_patients,
  count_if(is_psychotropic) AS n_psychotropic, 100.0 * count_if(is_psychotropic) / count(*) AS pct_psychotropic,
  count_if(drug_class = 'benzodiazepine') AS n_benzodiazepine, count(ddd_num) AS n_ddd, avg(ddd_num) AS mean_ddd,
  sum(ddd_num) AS total_ddd
FROM d
