WITH @visit_labels@,
cnt AS (
  SELECT drug_class, make_date(year, month, 1) AS m, count(*) AS n FROM v
  WHERE is_intoxication AND year IS NOT NULL AND month IS NOT NULL AND drug_class IS NOT NULL GROUP BY drug_class, m
),
rng AS (SELECT min(m) AS lo, max(m) AS hi FROM cnt),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM rng),
cls AS (SELECT DISTINCT drug_class FROM cnt),
grid AS (
  SELECT c.drug_class, mo.m,
    CAST(date_diff('month', (SELECT lo FROM rng), mo.m) AS DOUBLE) AS t,
    CAST(date_diff('month', (SELECT lo FROM rng), DATE '2020-03-01') AS DOUBLE) AS t0,
    mo.m >= DATE '2020-03-01' AS post, CAST(coalesce(cnt.n, 0) AS DOUBLE) AS y
  FROM cls c CROSS JOIN months mo LEFT JOIN cnt ON cnt.drug_class = c.drug_class AND cnt.m = mo.m
),
fit AS (
  SELECT drug_class, CAST(count(*) FILTER (WHERE NOT post) AS INTEGER) AS n_pre, CAST(count(*) FILTER (WHERE post) AS INTEGER) AS n_post,
    regr_intercept(y, t) FILTER (WHERE NOT post) AS pi, regr_slope(y, t) FILTER (WHERE NOT post) AS ps,
    regr_intercept(y, t) FILTER (WHERE post) AS qi, regr_slope(y, t) FILTER (WHERE post) AS qs, any_value(t0) AS t0
  FROM grid GROUP BY drug_class
),
ok AS (
  SELECT drug_class, n_pre, n_post, t0,
    CASE WHEN n_pre >= 2 THEN pi END AS pi, CASE WHEN n_pre >= 2 THEN ps END AS ps,
    CASE WHEN n_post >= 2 THEN qi END AS qi, CASE WHEN n_post >= 2 THEN qs END AS qs
  FROM fit
)
SELECT drug_class, n_pre AS n_months_pre, n_post AS n_months_post, pi AS pre_intercept, ps AS pre_slope,
  qi AS post_intercept, qs AS post_slope, (qi + qs * t0) - (pi + ps * t0) AS level_change, qs - ps AS slope_change
FROM ok
