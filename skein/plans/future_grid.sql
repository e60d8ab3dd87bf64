-- Ten future half-year periods after each list's last observed period.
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
last AS (SELECT list_name, max(t) AS last FROM series GROUP BY list_name)
SELECT list_name, (last + 6 * k)::INT AS t, 1993 + (last + 6 * k) / 12.0 AS year
FROM last, range(1, 11) r(k)
