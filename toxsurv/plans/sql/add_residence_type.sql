WITH @visit_labels@, @area_flags@
SELECT patient_id, year_month, residence, residence_type FROM vr
