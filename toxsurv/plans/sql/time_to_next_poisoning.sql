WITH @visit_labels@,
c AS (
  SELECT patient_id AS pid, 12 * year + month AS m, coalesce(basic_intent, 'Not recorded') AS intent FROM v
  WHERE basic_case AND year BETWEEN 2017 AND 2025 AND patient_id IS NOT NULL
    AND patient_id <> 'MB-0000000000000000000000000000000000000000000000000000000000000000'
),
f AS (SELECT pid, min(m) AS first FROM c GROUP BY pid),
t AS (
  SELECT f.pid, first, min(c.m) AS next FROM f LEFT JOIN c ON c.pid = f.pid AND c.m > first GROUP BY ALL
),
p AS (
  SELECT DISTINCT t.pid, unnest([c.intent, 'All']) AS intent, coalesce(next, 12 * 2025 + 12) - first AS time, next IS NOT NULL AS event
  FROM t JOIN c ON c.pid = t.pid AND c.m = t.first
),
g AS (SELECT intent, unnest(range(1, CAST(max(time) AS BIGINT) + 1)) AS months FROM p GROUP BY intent),
r AS (
  SELECT g.intent, g.months, count(*) AS n_at_risk, count_if(event AND time = g.months) AS n_events
  FROM g JOIN p ON p.intent = g.intent AND p.time >= g.months GROUP BY ALL
),
k AS (
  SELECT *, product(1 - n_events / n_at_risk) OVER w AS survival,
    sum(CASE WHEN n_at_risk > n_events THEN n_events / (n_at_risk * (n_at_risk - n_events)) END) OVER w AS spread
  FROM r WINDOW w AS (PARTITION BY intent ORDER BY months)
)
SELECT intent, CAST(months AS INTEGER) AS months, n_at_risk, n_events, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error FROM k
