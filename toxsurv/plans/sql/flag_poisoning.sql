WITH @visit_labels@
SELECT patient_id, year_month, diagnosis_code_primary, basic_case AS is_poisoning FROM v
