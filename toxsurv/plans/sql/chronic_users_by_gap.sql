WITH @dispensing_labels@,
r AS (
  SELECT pid AS patient_id, drug_class, year, CAST(disp_ts AS DATE) AS day FROM d WHERE disp_ts IS NOT NULL AND pid IS NOT NULL
),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY patient_id, drug_class, year ORDER BY day) AS gap FROM r)
SELECT patient_id, drug_class, year, count(*) AS n_prescriptions, CAST(max(gap) AS INTEGER) AS max_gap_days,
  count(*) >= 4 AND coalesce(max(gap) <= 90, false) AS is_chronic
FROM gaps GROUP BY patient_id, drug_class, year
