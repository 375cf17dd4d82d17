WITH @visit_labels@, @psychiatric_contacts@,
oc_class AS (
  SELECT oc.*, CASE WHEN regexp_matches(c, '^(F|R45851|29[0-9]|30[0-9]|31[0-9])') THEN
    CASE WHEN regexp_matches(c, '^(F32|F33|F341|296|3004|311)') THEN 'Depression'
      WHEN regexp_matches(c, '^(F40|F41|300[0-3])') THEN 'Anxiety disorders'
      WHEN regexp_matches(c, '^(F43|309)') THEN 'Adjustment disorders'
      WHEN regexp_matches(c, '^(F30|F31)') THEN 'Bipolar disorder'
      WHEN regexp_matches(c, '^(F2[0-5]|F28|F29|295|297|298)') THEN 'Schizophrenia spectrum'
      WHEN regexp_matches(c, '^(F50|3071|3075[0-4]|30759)') THEN 'Eating disorders'
      WHEN regexp_matches(c, '^(F6[01]|301)') THEN 'Personality disorders'
      WHEN regexp_matches(c, '^(F1[0-9]|30[3-5])') THEN 'Substance use disorders'
      WHEN regexp_matches(c, '^(F90|3140)') THEN 'ADHD'
      WHEN starts_with(c, 'R45851') THEN 'Self-harm ideation'
      WHEN regexp_matches(c, '^(F34|F38|F39)') THEN 'Other mood disorders'
      ELSE 'Other mental health' END END AS cls
  FROM oc
)
SELECT v.patient_id, any_value(v.year_month) AS year_month, any_value(v.diagnosis_code_primary) AS diagnosis_code_primary,
  any_value(v.basic_class) AS drug_class, any_value(v.presentation_date) AS presentation_date,
  count(o.day) > 0 AS had_prior_contact, count(o.day) AS n_prior_contacts,
  CAST(any_value(v.presentation_date) - max(o.day) AS INTEGER) AS days_since_last_contact,
  coalesce(list_sort(list(DISTINCT o.cls) FILTER (WHERE o.cls IS NOT NULL)), CAST([] AS VARCHAR[])) AS contact_classes
FROM v LEFT JOIN oc_class o ON o.patient_id = v.patient_id AND o.day >= v.presentation_date - 365 AND o.day < v.presentation_date
WHERE v.basic_case GROUP BY v._rid, v.patient_id
