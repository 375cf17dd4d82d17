WITH @visit_labels@
SELECT patient_id, year_month, diagnosis_code_primary, detailed_case AS is_intoxication,
  detailed_system AS coding_system, detailed_class AS drug_class
FROM v
