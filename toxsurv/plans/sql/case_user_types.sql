WITH @visit_labels@, @dispensing_labels@, @prior_pairs@, @last_prior@,
t AS (SELECT count_if(was_chronic_user) AS c, count_if(had_prior_prescription AND NOT was_chronic_user) AS s,
             count_if(NOT had_prior_prescription) AS nn, count(*) AS total FROM lp)
SELECT 'Chronic' AS user_type, c AS n_cases, CASE WHEN total > 0 THEN 100.0 * c / total END AS pct FROM t
UNION ALL SELECT 'Sporadic', s, CASE WHEN total > 0 THEN 100.0 * s / total END FROM t
UNION ALL SELECT 'No prior dispensing', nn, CASE WHEN total > 0 THEN 100.0 * nn / total END FROM t
