WITH @dispensing_labels@
SELECT patient_id, disp_ts AS dispensing_date, atc_code, year_month, year, month, is_benzodiazepine, is_z_drug,
  is_opioid, is_antidepressant, is_stimulant, is_psychotropic, days_to_dispense, drug_class
FROM d
