WITH @dispensing_labels@,
c AS (
  SELECT count(*) AS total,
    count_if(disp_ts IS NULL) AS bad_dispensing_date,
    count_if(presc_ts IS NULL) AS bad_prescription_date,
    count_if(disp_ts < presc_ts) AS dispensed_before_prescribed,
    count_if(ddd_num IS NULL) AS missing_ddd,
    count_if(ddd_num < 0) AS negative_ddd,
    count_if(atc_code IS NULL OR regexp_replace(atc_code, '^\s+|\s+$', '', 'g') = '') AS missing_atc,
    count_if(patient_id IS NULL OR regexp_replace(patient_id, '^\s+|\s+$', '', 'g') = '') AS missing_patient,
    count_if(patient_id = 'MB-0000000000000000000000000000000000000000000000000000000000000000') AS placeholder_patient,
    count_if(regexp_matches(extract_file, '^pharma_[0-9]{4}\.csv$')
             AND TRY_CAST(substr(extract_file, 8, 4) AS INTEGER) <> year(disp_ts)) AS late_row,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispensings)) AS repeated_row
  FROM d
)
SELECT 'bad_dispensing_date' AS "check", bad_dispensing_date AS n_rows, 100.0 * bad_dispensing_date / total AS pct FROM c
UNION ALL SELECT 'bad_prescription_date', bad_prescription_date, 100.0 * bad_prescription_date / total FROM c
UNION ALL SELECT 'dispensed_before_prescribed', dispensed_before_prescribed, 100.0 * dispensed_before_prescribed / total FROM c
UNION ALL SELECT 'missing_ddd', missing_ddd, 100.0 * missing_ddd / total FROM c
UNION ALL SELECT 'negative_ddd', negative_ddd, 100.0 * negative_ddd / total FROM c
UNION ALL SELECT 'missing_atc', missing_atc, 100.0 * missing_atc / total FROM c
UNION ALL SELECT 'missing_patient', missing_patient, 100.0 * missing_patient / total FROM c
UNION ALL SELECT 'placeholder_patient', placeholder_patient, 100.0 * placeholder_patient / total FROM c
UNION ALL SELECT 'late_row', late_row, 100.0 * late_row / total FROM c
UNION ALL SELECT 'repeated_row', repeated_row, 100.0 * repeated_row / total FROM c
