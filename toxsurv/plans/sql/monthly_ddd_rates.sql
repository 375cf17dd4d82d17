WITH @dispensing_labels@
SELECT year_month, label_class AS drug_class, coalesce(sum(ddd_num), 0.0) AS total_ddd,
  coalesce(sum(ddd_num), 0.0) / 30.0 / (10000000 / 1000.0) AS ddd_per_1000_per_day
FROM d WHERE disp_ts IS NOT NULL GROUP BY year_month, label_class
