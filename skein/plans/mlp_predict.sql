-- Forward pass of the stand-in 1-10-1 ReLU network over every scaled point.
WITH p AS (SELECT *, trim(data) AS pd FROM perf_lists),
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
  FROM pos p JOIN stats s USING (list_name, measure))
SELECT list_name, measure, t, ((((((((((0.05) + 0.3::DOUBLE * greatest(0.0, -1.125::DOUBLE * t_scaled + -0.45::DOUBLE)) + -0.3::DOUBLE * greatest(0.0, -0.875::DOUBLE * t_scaled + -0.35::DOUBLE)) + 0.3::DOUBLE * greatest(0.0, -0.625::DOUBLE * t_scaled + -0.25::DOUBLE)) + -0.3::DOUBLE * greatest(0.0, -0.375::DOUBLE * t_scaled + -0.14999999999999997::DOUBLE)) + 0.3::DOUBLE * greatest(0.0, -0.125::DOUBLE * t_scaled + -0.04999999999999999::DOUBLE)) + -0.3::DOUBLE * greatest(0.0, 0.125::DOUBLE * t_scaled + 0.04999999999999999::DOUBLE)) + 0.3::DOUBLE * greatest(0.0, 0.375::DOUBLE * t_scaled + 0.15000000000000008::DOUBLE)) + -0.3::DOUBLE * greatest(0.0, 0.625::DOUBLE * t_scaled + 0.25000000000000006::DOUBLE)) + 0.3::DOUBLE * greatest(0.0, 0.875::DOUBLE * t_scaled + 0.35000000000000003::DOUBLE)) + -0.3::DOUBLE * greatest(0.0, 1.125::DOUBLE * t_scaled + 0.45::DOUBLE) AS prediction FROM scaled
