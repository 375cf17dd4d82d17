WITH @dispensing_labels@, @user_types@
SELECT drug_class, count_if(user_type = 'Chronic') AS n_chronic, count_if(user_type = 'Sporadic') AS n_sporadic,
  round_even(100.0 * count_if(user_type = 'Chronic') / count(*), 1) AS pct_chronic
FROM ut GROUP BY drug_class
