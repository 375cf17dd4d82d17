WITH @visit_labels@
SELECT patient_id, year_month, age_years, age_group FROM v
