WITH @visit_labels@, @area_flags@, @stratum_rows@, @stratum_metrics@
SELECT dimension, stratum, n_years, total_cases, mean_cases, mean_yoy_growth FROM strat
WHERE dimension <> 'facility_id' OR n_years > 0
