WITH @visit_labels@, @area_flags@, @stratum_rows@, @stratum_metrics@
SELECT dimension, stratum, year, CAST(n AS BIGINT) AS n_cases FROM s_cy WHERE dimension <> 'facility_id'
