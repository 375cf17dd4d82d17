WITH @visit_labels@
SELECT patient_id, year_month, diagnosis_code_primary, intent_primary AS intent FROM v
