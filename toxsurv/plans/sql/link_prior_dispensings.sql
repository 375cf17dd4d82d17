WITH @visit_labels@, @dispensing_labels@, @prior_pairs@, @linked@
SELECT * FROM linked
