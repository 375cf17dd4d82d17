WITH @visit_labels@, @discharge_codes@,
m AS (
  SELECT v._rid, v.basic_class, v.is_admitted, count(h.m) > 0 AS recorded, count(h.cls) > 0 AS confirmed,
    count_if(h.cls = v.basic_class) > 0 AS same_class
  FROM v LEFT JOIN h_class h ON h.patient_id = v.patient_id AND h.m - (v.year * 12 + v.month) IN (0, 1)
  WHERE v.basic_case GROUP BY v._rid, v.basic_class, v.is_admitted
),
s AS (SELECT 'all' AS scope, * FROM m UNION ALL SELECT 'admitted', * FROM m WHERE is_admitted),
r AS (
  SELECT scope, basic_class AS drug_class, recorded, confirmed, same_class FROM s
  UNION ALL SELECT t.scope, 'total', s.recorded, s.confirmed, s.same_class
  FROM (VALUES ('all'), ('admitted')) t(scope) LEFT JOIN s ON s.scope = t.scope
)
SELECT scope, drug_class, count(recorded) AS n_cases, count_if(recorded) AS n_recorded, count_if(confirmed) AS n_confirmed,
  count_if(same_class) AS n_same_class, 100.0 * count_if(recorded) / nullif(count(recorded), 0) AS pct_recorded,
  100.0 * count_if(confirmed) / nullif(count(recorded), 0) AS pct_confirmed,
  100.0 * count_if(same_class) / nullif(count(recorded), 0) AS pct_same_class
FROM r GROUP BY scope, drug_class
