WITH @visit_labels@
SELECT patient_id, year_month, diagnosis_code_primary, mh_primary AS is_mental_health, mh_system AS coding_system,
  mh_class_primary AS diagnosis_class
FROM v
