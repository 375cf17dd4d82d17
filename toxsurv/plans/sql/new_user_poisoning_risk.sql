WITH @visit_labels@, @dispensing_labels@,
s AS (
  SELECT pid, label_class AS drug_class, CAST(min(disp_ts) AS DATE) AS start FROM d
  WHERE label_class NOT IN ('unknown', 'other') AND disp_ts IS NOT NULL AND pid IS NOT NULL
  GROUP BY pid, label_class HAVING CAST(min(disp_ts) AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2024-12-31'
),
f AS (
  SELECT s.pid, s.drug_class, s.start, min(v.presentation_date) - s.start AS days
  FROM s LEFT JOIN v ON v.basic_case AND v.patient_id = s.pid AND v.presentation_date - s.start BETWEEN 1 AND 365
  GROUP BY s.pid, s.drug_class, s.start
)
SELECT drug_class, CAST(year(start) AS INTEGER) AS start_year, count(*) AS n_starters, count(days) AS n_poisoned,
  1000.0 * count(days) / count(*) AS per_1000, avg(days) AS mean_days
FROM f GROUP BY drug_class, year(start)
