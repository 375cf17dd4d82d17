WITH @dispensing_labels@
SELECT year_month, drug_class, count(*) AS n_prescriptions, count(DISTINCT pid) AS n_patients FROM d
GROUP BY year_month, drug_class
