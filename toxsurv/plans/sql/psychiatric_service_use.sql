WITH @dispensing_labels@, @psychiatric_contacts@,
u AS (
  SELECT label_class AS drug_class, year, pid, ddd_num, (pid, year) IN (SELECT (patient_id, year(day)) FROM oc WHERE day IS NOT NULL) AS has_contact
  FROM d WHERE label_class NOT IN ('unknown', 'other') AND year IS NOT NULL AND pid IS NOT NULL
),
g AS (
  SELECT drug_class, year, has_contact, count(DISTINCT pid) AS n_patients, count(*) AS n_prescriptions, coalesce(sum(ddd_num), 0.0) AS total_ddd
  FROM u GROUP BY ALL
)
SELECT g.drug_class, g.year, g.has_contact, g.n_patients, g.n_prescriptions, g.total_ddd, g.total_ddd / g.n_patients AS ddd_per_patient,
  100.0 * g.n_patients / (SELECT count(DISTINCT pid) FROM u WHERE u.drug_class = g.drug_class AND u.year = g.year) AS pct_patients,
  CASE WHEN p.total_ddd > 0 THEN (g.total_ddd - p.total_ddd) / p.total_ddd * 100 END AS ddd_growth
FROM g LEFT JOIN g p ON p.drug_class = g.drug_class AND p.has_contact = g.has_contact AND p.year = g.year - 1
