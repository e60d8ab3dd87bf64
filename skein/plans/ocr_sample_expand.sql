-- Clipped quadrilateral and its bounding box as two recogniser samples per plate.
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
c AS (SELECT file, plate_idx, text,
             list_transform(box, lambda p: [greatest(p[1], 0), greatest(p[2], 0)]) AS clipped FROM plates),
b AS (SELECT *, list_min(list_transform(clipped, lambda p: p[1])) AS x_min,
                list_min(list_transform(clipped, lambda p: p[2])) AS y_min,
                list_max(list_transform(clipped, lambda p: p[1])) AS x_max,
                list_max(list_transform(clipped, lambda p: p[2])) AS y_max FROM c)
SELECT file, plate_idx, false AS boxed, clipped AS corners, x_min, y_min, x_max, y_max, text FROM b
UNION ALL
SELECT file, plate_idx, true, [[x_min, y_min], [x_max, y_min], [x_max, y_max], [x_min, y_max]],
       x_min, y_min, x_max, y_max, text FROM b
