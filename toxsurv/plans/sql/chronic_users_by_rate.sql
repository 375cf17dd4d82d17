WITH @dispensing_labels@,
g AS (
  SELECT patient_id, drug_class, count(*) AS n_prescriptions, min(disp_ts) AS first_date, max(disp_ts) AS last_date
  FROM d WHERE is_psychotropic GROUP BY patient_id, drug_class
),
s AS (SELECT *, CAST(trunc(epoch(last_date - first_date) / 86400) AS INTEGER) AS span_days FROM g),
r AS (SELECT *, CASE WHEN span_days IS NULL OR span_days = 0 THEN CAST(n_prescriptions AS DOUBLE)
                     ELSE n_prescriptions * 365.25 / span_days END AS annual_rate FROM s)
SELECT patient_id, drug_class, n_prescriptions, first_date, last_date, span_days, annual_rate,
  coalesce(annual_rate >= 4 AND span_days >= 90, false) AS is_chronic
FROM r
