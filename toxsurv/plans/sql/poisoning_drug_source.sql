WITH @visit_labels@, @dispensing_labels@, @treated_days@,
c AS (
  SELECT row_number() OVER () AS rid, v.patient_id AS pid, presentation_date AS pd, basic_class AS drug_class FROM v
  JOIN pt ON pt.pid = v.patient_id AND pt.pd = v.presentation_date
  WHERE basic_case AND basic_class IN ('benzodiazepine', 'opioid', 'antidepressant', 'stimulant', 'other_psychotropic')
),
s AS (
  SELECT c.rid, c.drug_class, c.pd, c.pd - max(psy.day) AS since FROM c
  LEFT JOIN psy ON psy.pid = c.pid AND psy.drug_class = c.drug_class AND psy.day < c.pd GROUP BY c.rid, c.drug_class, c.pd
)
SELECT drug_class, CAST(year(pd) AS INTEGER) AS year, count(*) AS n_cases, count(*) FILTER (WHERE since <= 365) AS n_recent, count(*) FILTER (WHERE since > 365) AS n_earlier,
  count_if(since IS NULL) AS n_none, 100.0 * count(*) FILTER (WHERE since <= 365) / count(*) AS pct_recent, 100.0 * count_if(since IS NULL) / count(*) AS pct_none
FROM s GROUP BY drug_class, year(pd)
