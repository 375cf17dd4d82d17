WITH @dispensing_labels@, @annual_ddd@
SELECT year, drug_class, total_ddd, n_patients, ddd_per_1000_day, ddd_per_patient FROM ann
