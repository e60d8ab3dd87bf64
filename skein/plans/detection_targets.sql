-- Box, label 1 and even-odd polygon fill as inclusive pixel runs per plate row.
WITH recs AS (SELECT DISTINCT file, nums FROM plate_annotations),
conflicting AS (SELECT file FROM recs GROUP BY file HAVING count(*) > 1),
kept AS (SELECT * FROM recs WHERE file NOT IN (SELECT file FROM conflicting)),
exploded AS (
  SELECT file, (generate_subscripts(nums, 1) - 1)::INT AS plate_idx, unnest(nums) AS plate FROM kept),
plates AS (
  SELECT file, plate_idx, plate.box AS box, plate.text AS text FROM exploded
  WHERE plate.box IS NOT NULL AND len(plate.box) = 4
    AND list_bool_and(list_transform(plate.box, lambda p: p IS NOT NULL AND len(p) = 2
                                     AND p[1] IS NOT NULL AND p[2] IS NOT NULL))
    AND plate.text IS NOT NULL AND NOT regexp_full_match(plate.text, '\s*')),
b AS (SELECT file, plate_idx, box,
             list_min(list_transform(box, lambda p: p[1])) AS x_min, list_min(list_transform(box, lambda p: p[2])) AS y_min,
             list_max(list_transform(box, lambda p: p[1])) AS x_max, list_max(list_transform(box, lambda p: p[2])) AS y_max
      FROM plates),
rows AS (SELECT *, unnest(range(greatest(y_min, 0), y_max)) AS y FROM b),
cr AS (
  SELECT *, list_sort(list_filter(list_transform(range(0, 4), lambda k:
      CASE WHEN least(box[k + 1][2], box[(k + 1) % 4 + 1][2]) <= y AND y < greatest(box[k + 1][2], box[(k + 1) % 4 + 1][2])
           THEN box[k + 1][1]::DOUBLE + (y - box[k + 1][2])::DOUBLE * (box[(k + 1) % 4 + 1][1] - box[k + 1][1])::DOUBLE
                / (box[(k + 1) % 4 + 1][2] - box[k + 1][2])::DOUBLE END), lambda c: c IS NOT NULL)) AS c
  FROM rows),
iv AS (
  SELECT *, list_filter(list_transform(range(0, len(c) // 2), lambda i:
            {'x_start': greatest(ceil(c[2 * i + 1]), 0)::INT, 'x_end': (ceil(c[2 * i + 2]) - 1)::INT}),
            lambda r: r.x_start <= r.x_end) AS ivs
  FROM cr),
merged AS (
  SELECT *, CASE WHEN len(ivs) = 2 AND ivs[1].x_end + 1 >= ivs[2].x_start
                 THEN [{'x_start': ivs[1].x_start, 'x_end': greatest(ivs[1].x_end, ivs[2].x_end)}]
                 ELSE ivs END AS runs
  FROM iv)
SELECT file, plate_idx, y::INT AS y, runs, x_min, y_min, x_max, y_max, 1 AS label FROM merged WHERE len(runs) > 0
