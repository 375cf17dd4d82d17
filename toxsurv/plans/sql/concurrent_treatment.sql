-- Lists every day that an episode covers, which only a test can afford.
WITH @dispensing_labels@,
days AS (
  SELECT DISTINCT pid, label_class AS cls, CAST(disp_ts AS DATE) AS day FROM d
  WHERE label_class NOT IN ('unknown', 'other') AND disp_ts IS NOT NULL AND pid IS NOT NULL
),
nexts AS (SELECT *, lead(day) OVER (PARTITION BY pid, cls ORDER BY day) AS next_day FROM days),
covered AS (
  SELECT pid, cls, CAST(unnest(range(day, CASE WHEN next_day - day <= 90 THEN next_day ELSE day + 1 END, INTERVAL 1 DAY)) AS DATE) AS day
  FROM nexts
),
treated AS (SELECT year(day) AS year, cls, count(DISTINCT pid) AS n FROM covered GROUP BY ALL),
both_ AS (
  SELECT year(a.day) AS year, a.cls AS class_a, b.cls AS class_b, count(DISTINCT a.pid) AS n_patients, count(*) AS n_days
  FROM covered a JOIN covered b ON a.pid = b.pid AND a.day = b.day AND a.cls < b.cls GROUP BY ALL
)
SELECT CAST(p.year AS INTEGER) AS year, class_a, class_b, n_patients, n_days, 100.0 * n_patients / a.n AS pct_of_a,
  100.0 * n_patients / b.n AS pct_of_b
FROM both_ p JOIN treated a ON a.year = p.year AND a.cls = class_a JOIN treated b ON b.year = p.year AND b.cls = class_b
