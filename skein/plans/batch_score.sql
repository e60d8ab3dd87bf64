-- Batch-scored predictions of the gradient-descent fit for the valid test rows.
-- Gradient descent from zero, 101 steps of 0.01; each step's mean gradient is written
-- through the sums x'x, x'y, sum x and sum y, which equal the row means exactly.
WITH RECURSIVE r AS (
  SELECT packed[1] AS x1, packed[2] AS x2, packed[3] AS x3, packed[4] AS y FROM regression_rows
  WHERE split = 'train' AND packed IS NOT NULL AND len(packed) = 4
    AND list_bool_and(list_transform(packed, lambda x: x IS NOT NULL AND isfinite(x)))),
st AS (
  SELECT count(*)::DOUBLE AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(y) AS sy,
         sum(x1 * x1) AS s11, sum(x1 * x2) AS s12, sum(x1 * x3) AS s13, sum(x2 * x2) AS s22,
         sum(x2 * x3) AS s23, sum(x3 * x3) AS s33, sum(x1 * y) AS s1y, sum(x2 * y) AS s2y, sum(x3 * y) AS s3y
  FROM r),
gd(it, w1, w2, w3, b) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT it + 1,
         w1 - 0.01 * (s11 * w1 + s12 * w2 + s13 * w3 + s1 * b - s1y) / n,
         w2 - 0.01 * (s12 * w1 + s22 * w2 + s23 * w3 + s2 * b - s2y) / n,
         w3 - 0.01 * (s13 * w1 + s23 * w2 + s33 * w3 + s3 * b - s3y) / n,
         b - 0.01 * (s1 * w1 + s2 * w2 + s3 * w3 + n * b - sy) / n
  FROM gd, st WHERE it < 101),
model AS (SELECT w1, w2, w3, b, n FROM gd, st WHERE it = 101)
SELECT row_id, CASE WHEN packed IS NOT NULL AND len(packed) = 3
  AND list_bool_and(list_transform(packed, lambda x: x IS NOT NULL AND isfinite(x)))
  THEN packed[1] * w1 + packed[2] * w2 + packed[3] * w3 + b END AS prediction
FROM regression_rows, model WHERE split = 'test' AND packed IS NOT NULL AND len(packed) = 3
  AND list_bool_and(list_transform(packed, lambda x: x IS NOT NULL AND isfinite(x)))
