WITH @visit_labels@, @area_flags@,
cols AS (
  SELECT 'sex' AS column_name, sex_registry AS value FROM vr
  UNION ALL SELECT 'disposition', disposition_desc FROM vr
  UNION ALL SELECT 'drug_class', basic_class FROM vr
  UNION ALL SELECT 'age_group', age_group FROM vr
  UNION ALL SELECT 'residence_type', residence_type FROM vr
),
clean AS (
  SELECT column_name, CASE WHEN regexp_replace(value, '^\s+|\s+$', '', 'g') IN ('_', 'DATO NON APPLICABILE', '', 'NA', 'N/A') THEN NULL ELSE value END AS value
  FROM cols
),
cnt AS (SELECT column_name, value, count(*) AS n FROM clean GROUP BY column_name, value)
SELECT column_name, value, n, 100.0 * n / (SELECT count(*) FROM ed_visits) AS pct,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank
FROM cnt WHERE value IS NOT NULL
