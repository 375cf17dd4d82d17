WITH @visit_labels@
SELECT patient_id, year_month, diagnosis_code_primary, disposition_code, basic_class AS drug_class,
  basic_intent AS intent, year, presentation_date
FROM v WHERE basic_case
