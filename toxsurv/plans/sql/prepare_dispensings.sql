WITH @dispensing_labels@
SELECT patient_id, disp_ts AS dispensing_date, atc_code, ddd_num AS ddd, label_class AS drug_class,
  label_class = 'benzodiazepine' AS is_benzodiazepine, label_class = 'z_drug' AS is_z_drug,
  label_class = 'opioid' AS is_opioid, label_class NOT IN ('unknown', 'other') AS is_psychotropic,
  year, year_month
FROM d
