WITH @visit_labels@, @area_flags@, @stratum_rows@, @stratum_metrics@
SELECT stratum AS facility_id, n_years, total_cases, mean_cases, mean_yoy_growth FROM strat
WHERE dimension = 'facility_id' AND n_years > 0
