WITH @visit_labels@, @dispensing_labels@, @prior_pairs@, @linked@,
w AS (SELECT * FROM summary_l, overlap)
SELECT 'n_cases' AS metric, CAST(n_cases AS DOUBLE) AS value FROM w
UNION ALL SELECT 'n_linked', n_linked FROM w
UNION ALL SELECT 'n_unlinked', n_unlinked FROM w
UNION ALL SELECT 'pct_linked', pct_linked FROM w
UNION ALL SELECT 'n_benzo_linked', n_benzo_linked FROM w
UNION ALL SELECT 'pct_benzo_of_linked', pct_benzo_of_linked FROM w
UNION ALL SELECT 'n_opioid_linked', n_opioid_linked FROM w
UNION ALL SELECT 'pct_opioid_of_linked', pct_opioid_of_linked FROM w
UNION ALL SELECT 'mean_prior_rx_linked', mean_prior_rx_linked FROM w
UNION ALL SELECT 'n_case_patients', n_case_patients FROM w
UNION ALL SELECT 'n_with_rx', n_with_rx FROM w
UNION ALL SELECT 'n_without_rx', n_without_rx FROM w
UNION ALL SELECT 'pct_with_rx', pct_with_rx FROM w
