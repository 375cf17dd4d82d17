WITH @visit_labels@, @area_flags@,
st AS (
  SELECT 'sex' AS dimension, sex AS stratum, year, is_intoxication FROM vr WHERE is_admitted
  UNION ALL SELECT 'age_group', age_group, year, is_intoxication FROM vr WHERE is_admitted
  UNION ALL SELECT 'residence_type', residence_type, year, is_intoxication FROM vr WHERE is_admitted
),
@stratum_metrics@
SELECT dimension, stratum, n_years, total_cases, mean_cases, mean_yoy_growth FROM strat
