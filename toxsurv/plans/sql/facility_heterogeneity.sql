WITH @visit_labels@, @area_flags@, @stratum_rows@, @stratum_metrics@,
f AS (SELECT round_even(mean_yoy_growth, 1) AS g FROM strat WHERE dimension = 'facility_id' AND n_years > 0)
SELECT count(*) AS n_facilities,
  CASE WHEN count(*) >= 2 THEN stddev_pop(g) END AS sd_growth,
  CASE WHEN count(*) >= 2 THEN max(g) - min(g) END AS range_growth,
  coalesce(count(*) >= 2 AND stddev_pop(g) > 10, false) AS is_substantial
FROM f
