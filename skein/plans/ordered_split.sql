-- Rows before position floor(0.8 N) of each table train, the others validate.
SELECT 'perf_lists' AS source, row_id AS order_key, row_number() OVER (ORDER BY row_id) AS position,
       CASE WHEN row_number() OVER (ORDER BY row_id) < floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'val' END AS split
FROM perf_lists
UNION ALL
SELECT 'feature_vectors' AS source, vec_id AS order_key, row_number() OVER (ORDER BY vec_id) AS position,
       CASE WHEN row_number() OVER (ORDER BY vec_id) < floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'val' END AS split
FROM feature_vectors
UNION ALL
SELECT 'regression_rows' AS source, row_id AS order_key, row_number() OVER (ORDER BY row_id) AS position,
       CASE WHEN row_number() OVER (ORDER BY row_id) < floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'val' END AS split
FROM regression_rows
