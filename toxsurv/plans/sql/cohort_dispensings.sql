WITH @visit_labels@
SELECT * FROM dispensings
WHERE patient_id IN (
  SELECT patient_id FROM v WHERE basic_case AND patient_id IS NOT NULL
    AND patient_id <> 'MB-0000000000000000000000000000000000000000000000000000000000000000'
)
