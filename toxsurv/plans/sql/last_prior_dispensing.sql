WITH @visit_labels@, @dispensing_labels@, @prior_pairs@, @last_prior@
SELECT * FROM lp
