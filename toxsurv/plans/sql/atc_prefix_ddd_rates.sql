WITH @dispensing_labels@,
p AS (
  SELECT year, pid, ddd_num,
    CASE WHEN _atc IS NULL OR _atc = '' THEN NULL
         WHEN starts_with(_atc, 'N05BA') OR starts_with(_atc, 'N05CD') THEN 'benzodiazepine'
         WHEN starts_with(_atc, 'N05CF') THEN 'z_drug'
         WHEN starts_with(_atc, 'N02A') THEN 'opioid'
         WHEN starts_with(_atc, 'N06A') THEN 'antidepressant'
         WHEN starts_with(_atc, 'N06BA') THEN 'stimulant'
         WHEN starts_with(_atc, 'N05A') THEN 'antipsychotic'
         ELSE 'other' END AS drug_class
  FROM d
)
SELECT year, drug_class, coalesce(sum(ddd_num), 0.0) AS total_ddd, count(DISTINCT pid) AS n_patients,
  coalesce(sum(ddd_num), 0.0) / 365.0 / (10000000 / 1000.0) AS ddd_per_1000_day
FROM p WHERE year IS NOT NULL AND drug_class IS NOT NULL GROUP BY year, drug_class
