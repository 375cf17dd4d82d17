WITH @visit_labels@
SELECT patient_id, year_month, diagnosis_code_primary, basic_case AS is_intoxication, basic_system AS coding_system,
  basic_class AS drug_class, basic_intent AS intent
FROM v
