WITH @visit_labels@, @area_flags@
SELECT municipality_key, is_urban FROM lk
