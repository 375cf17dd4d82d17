WITH @dispensing_labels@,
f AS (
  SELECT extract_file, row_number() OVER (ORDER BY extract_file <> 'pharma_synthetic.csv', encode(extract_file)) AS delivery
  FROM (SELECT DISTINCT extract_file FROM d)
),
a AS (
  SELECT f.extract_file, d.year, f.delivery, count(*) AS n_added, sum(ddd_num) AS ddd FROM d JOIN f ON f.extract_file = d.extract_file
  GROUP BY f.extract_file, d.year, f.delivery
),
p AS (
  SELECT a.extract_file, a.year, a.delivery, a.n_added, CAST(sum(b.n_added) AS BIGINT) AS n_published, coalesce(sum(b.ddd), 0) AS total_ddd
  FROM a JOIN a b ON b.year IS NOT DISTINCT FROM a.year AND b.delivery <= a.delivery GROUP BY a.extract_file, a.year, a.delivery, a.n_added
)
SELECT extract_file, CAST(year AS INTEGER) AS year, CAST(delivery AS INTEGER) AS delivery, n_added, n_published, total_ddd,
  100.0 * n_added / nullif(n_published - n_added, 0) AS pct_added
FROM p
