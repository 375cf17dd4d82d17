WITH @visit_labels@
SELECT
  CASE WHEN patient_id IS NULL OR trim(patient_id) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE patient_id END AS patient_id,
  CASE WHEN trim(year_month) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE year_month END AS year_month,
  age_years,
  CASE WHEN trim(age_flow) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE age_flow END AS age_flow,
  CASE WHEN trim(sex_registry) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE sex_registry END AS sex_registry,
  CASE WHEN trim(sex_flow) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE sex_flow END AS sex_flow,
  CASE WHEN trim(diagnosis_code_primary) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE diagnosis_code_primary END AS diagnosis_code_primary,
  CASE WHEN trim(diagnosis_desc_primary) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE diagnosis_desc_primary END AS diagnosis_desc_primary,
  CASE WHEN trim(diagnosis_code_secondary) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE diagnosis_code_secondary END AS diagnosis_code_secondary,
  CASE WHEN trim(diagnosis_desc_secondary) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE diagnosis_desc_secondary END AS diagnosis_desc_secondary,
  CASE WHEN trim(disposition_code) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE disposition_code END AS disposition_code,
  CASE WHEN trim(disposition_desc) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE disposition_desc END AS disposition_desc,
  CASE WHEN trim(nationality_code) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE nationality_code END AS nationality_code,
  person_count,
  CASE WHEN trim(facility_id) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE facility_id END AS facility_id,
  CASE WHEN trim(residence) IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE residence END AS residence,
  year, month, basic_case AS is_intoxication, basic_class AS drug_class, basic_intent AS intent, age_group
FROM v
