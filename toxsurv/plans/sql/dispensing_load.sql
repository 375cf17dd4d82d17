WITH @dispensing_labels@
SELECT patient_id, age_years, sex, presc_ts AS prescription_date, disp_ts AS dispensing_date, atc_code, drug_name,
  prescriber_type_code, prescriber_type_desc, ddd_num AS ddd, extract_file, year_month, year, month,
  is_benzodiazepine, is_z_drug, is_opioid, is_antidepressant, is_stimulant, is_psychotropic, days_to_dispense,
  drug_class
FROM d
