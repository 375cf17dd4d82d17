WITH @visit_labels@, @scoped_kept@, @trend_metrics@
SELECT scope, cls AS drug_class, total_cases, mean_cases, mean_yoy_growth, cagr, rank FROM summary
