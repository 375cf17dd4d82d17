WITH @visit_labels@,
c AS (
  SELECT count(*) AS total,
    count_if(patient_id IS NULL OR regexp_replace(patient_id, '^\s+|\s+$', '', 'g') = '') AS missing_patient,
    count_if(patient_id = 'MB-0000000000000000000000000000000000000000000000000000000000000000') AS placeholder_patient,
    count_if(_ym IS NULL) AS bad_month,
    count_if(age_years IS NULL OR age_years < 0 OR age_years > 150) AS bad_age,
    count_if(sex_registry IN ('F', 'M') AND sex_flow IN ('F', 'M') AND sex_registry <> sex_flow) AS sex_mismatch,
    count_if(diagnosis_code_primary IS NULL OR regexp_replace(diagnosis_code_primary, '^\s+|\s+$', '', 'g') IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A')) AS missing_primary_code,
    count_if(disposition_code IS NULL OR regexp_replace(disposition_code, '^\s+|\s+$', '', 'g') IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A')) AS missing_disposition,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ed_visits)) AS repeated_row
  FROM v
)
SELECT 'missing_patient' AS "check", missing_patient AS n_rows, 100.0 * missing_patient / total AS pct FROM c
UNION ALL SELECT 'placeholder_patient', placeholder_patient, 100.0 * placeholder_patient / total FROM c
UNION ALL SELECT 'bad_month', bad_month, 100.0 * bad_month / total FROM c
UNION ALL SELECT 'bad_age', bad_age, 100.0 * bad_age / total FROM c
UNION ALL SELECT 'sex_mismatch', sex_mismatch, 100.0 * sex_mismatch / total FROM c
UNION ALL SELECT 'missing_primary_code', missing_primary_code, 100.0 * missing_primary_code / total FROM c
UNION ALL SELECT 'missing_disposition', missing_disposition, 100.0 * missing_disposition / total FROM c
UNION ALL SELECT 'repeated_row', repeated_row, 100.0 * repeated_row / total FROM c
