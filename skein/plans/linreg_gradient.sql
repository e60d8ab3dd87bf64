-- Mean squared-error gradient at w = (1, 1, 1), b = 0 over the valid training rows.
WITH r AS (
  SELECT packed[1] AS x1, packed[2] AS x2, packed[3] AS x3, packed[4] AS y FROM regression_rows
  WHERE split = 'train' AND packed IS NOT NULL AND len(packed) = 4
    AND list_bool_and(list_transform(packed, lambda x: x IS NOT NULL AND isfinite(x)))),
e AS (SELECT x1, x2, x3, x1 * 1.0 + x2 * 1.0 + x3 * 1.0 + 0.0 - y AS e FROM r)
SELECT [avg(x1 * e), avg(x2 * e), avg(x3 * e)] AS grad, avg(e) AS grad_intercept, count(*)::BIGINT AS rows FROM e
