WITH @dispensing_labels@,
py AS (SELECT pid, year, count(*) AS n FROM d WHERE drug_class = 'benzodiazepine' AND disp_ts IS NOT NULL AND pid IS NOT NULL
       GROUP BY pid, year),
lab AS (SELECT CASE WHEN n >= 4 THEN 'chronic' ELSE 'sporadic' END AS user_type, n FROM py)
SELECT user_type, count(*) AS n_patient_years, round_even(avg(n), 1) AS mean_rx_per_year,
  100.0 * count(*) / (SELECT count(*) FROM lab) AS pct_patient_years
FROM lab GROUP BY user_type
