WITH @visit_labels@
SELECT patient_id, year_month, age_years, age_flow, sex_registry, sex_flow, diagnosis_code_primary,
  diagnosis_desc_primary, diagnosis_code_secondary, diagnosis_desc_secondary, disposition_code, disposition_desc,
  nationality_code, person_count, facility_id, residence, year, month, is_admitted, drug_class, is_intoxication,
  mental_health_class, is_mental_health
FROM v
