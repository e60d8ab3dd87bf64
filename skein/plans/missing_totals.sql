-- Missing totals from the scaled first and last systems, by 1000 steps of gradient descent over all lists.
WITH RECURSIVE p AS (SELECT *, trim(data) AS pd FROM perf_lists),
v AS (
  SELECT *, (CAST(regexp_extract(pd, '^([0-9]{1,2})/([0-9]{4})$', 2) AS INT) - 1993) * 12
            + CAST(regexp_extract(pd, '^([0-9]{1,2})/([0-9]{4})$', 1) AS INT) AS t
  FROM p
  WHERE regexp_full_match(pd, '[0-9]{1,2}/[0-9]{4}')
    AND CAST(regexp_extract(pd, '^([0-9]{1,2})/([0-9]{4})$', 1) AS INT) BETWEEN 1 AND 12),
latest AS (
  SELECT list_name, t, arg_max({'r1': rank1_gflops, 'r500': rank500_gflops, 's': sum_gflops}, row_id) AS r
  FROM v GROUP BY list_name, t),
series AS (
  SELECT list_name, t, 'rank1' AS measure, r.r1 AS value FROM latest WHERE r.r1 IS NOT NULL
  UNION ALL SELECT list_name, t, 'rank500', r.r500 FROM latest WHERE r.r500 IS NOT NULL
  UNION ALL SELECT list_name, t, 'sum', r.s FROM latest WHERE r.s IS NOT NULL),
pos AS (SELECT *, ln(value) AS lv FROM series WHERE value > 0),
stats AS (
  SELECT list_name, measure, avg(lv) AS mean, stddev_pop(lv) AS sd0,
         avg(t::DOUBLE) AS tm, stddev_pop(t::DOUBLE) AS tsd0
  FROM pos GROUP BY list_name, measure),
scaled AS (
  SELECT p.list_name, p.measure, p.t, p.value, s.mean,
         CASE WHEN s.sd0 = 0 THEN 1.0 ELSE s.sd0 END AS sd,
         (p.lv - s.mean) / CASE WHEN s.sd0 = 0 THEN 1.0 ELSE s.sd0 END AS scaled,
         (p.t - s.tm) / CASE WHEN s.tsd0 = 0 THEN 1.0 ELSE s.tsd0 END AS t_scaled
  FROM pos p JOIN stats s USING (list_name, measure)),
wide AS (
  SELECT list_name, t, max(scaled) FILTER (measure = 'rank1') AS x1, max(scaled) FILTER (measure = 'rank500') AS x2,
         max(scaled) FILTER (measure = 'sum') AS y
  FROM scaled GROUP BY list_name, t),
m AS (
  SELECT avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, avg(x1 * x1) AS m11, avg(x1 * x2) AS m12, avg(x2 * x2) AS m22,
         avg(x1 * y) AS m1y, avg(x2 * y) AS m2y
  FROM wide WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND y IS NOT NULL),
steps(i, w1, w2, b) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT i + 1, w1 - 0.01 * (m11 * w1 + m12 * w2 + m1 * b - m1y), w2 - 0.01 * (m12 * w1 + m22 * w2 + m2 * b - m2y),
         b - 0.01 * (m1 * w1 + m2 * w2 + b - my)
  FROM steps, m WHERE i < 1000),
totals AS (SELECT DISTINCT list_name, mean, sd FROM scaled WHERE measure = 'sum')
SELECT list_name, t, exp((x1 * w1 + x2 * w2 + b) * sd + mean) AS estimate
FROM wide JOIN totals USING (list_name), steps
WHERE i = 1000 AND x1 IS NOT NULL AND x2 IS NOT NULL AND y IS NULL
