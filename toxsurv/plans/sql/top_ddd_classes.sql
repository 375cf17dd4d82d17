WITH @dispensing_labels@
SELECT * FROM (
  SELECT drug_class, sum(ddd_num) AS total_ddd,
    CAST(row_number() OVER (ORDER BY sum(ddd_num) DESC NULLS LAST, drug_class) AS INTEGER) AS rank
  FROM d GROUP BY drug_class
) WHERE rank <= 5
