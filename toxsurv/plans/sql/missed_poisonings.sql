WITH @visit_labels@, @discharge_codes@,
s AS (
  SELECT DISTINCT patient_id, year, 'ed' AS source FROM v
  WHERE basic_case AND is_admitted AND year IS NOT NULL AND patient_id IS NOT NULL
    AND patient_id <> 'MB-0000000000000000000000000000000000000000000000000000000000000000'
  UNION ALL
  SELECT DISTINCT patient_id, (m - 1) // 12, 'hospital' FROM h_class WHERE cls IS NOT NULL AND patient_id IS NOT NULL
),
p AS (SELECT patient_id, year, bool_or(source = 'ed') AS e, bool_or(source = 'hospital') AS h FROM s GROUP BY patient_id, year),
n AS (SELECT year, count_if(e) AS ed, count_if(h) AS ho, count_if(e AND h) AS bo FROM p GROUP BY year)
SELECT CAST(year AS INTEGER) AS year, ed AS n_ed, ho AS n_hospital, bo AS n_both, (ed + 1) * (ho + 1) / (bo + 1) - 1 AS n_estimated,
  greatest((ed + 1) * (ho + 1) / (bo + 1) - 1 - (ed + ho - bo), 0) AS n_missed,
  sqrt((ed + 1) * (ho + 1) * (ed - bo) * (ho - bo) / ((bo + 1) * (bo + 1) * (bo + 2))) AS std_error
FROM n
