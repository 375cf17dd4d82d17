WITH RECURSIVE @visit_labels@, @dispensing_labels@, @treated_days@,
s AS (
  SELECT pid, drug_class, start, pd FROM (SELECT pid, drug_class, min(day) AS start FROM psy GROUP BY ALL)
  JOIN (SELECT pid, min(pd) AS pd FROM pt GROUP BY ALL) USING (pid) WHERE start < pd
),
p AS (
  SELECT pid, pd, start, [drug_class] AS classes FROM s
  UNION ALL
  SELECT p.pid, p.pd, s.start, list_append(p.classes, s.drug_class) FROM p JOIN s ON s.pid = p.pid AND s.start > p.start
),
n AS (
  SELECT classes, count(*) AS n_patients, avg(pd - start) AS mean_days FROM p WHERE len(classes) > 1 GROUP BY classes
),
owned AS (SELECT pid, list(drug_class) AS held FROM s GROUP BY pid)
SELECT array_to_string(classes, ' > ') AS path, n_patients, 100.0 * n_patients / (SELECT count(*) FROM owned) AS pct_patients,
  100.0 * n_patients / (SELECT count(*) FROM owned WHERE list_has_all(held, classes)) AS pct_in_order, mean_days
FROM n
