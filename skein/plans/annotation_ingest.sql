-- One row per valid plate of the de-duplicated, non-conflicting annotation records.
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
    AND plate.text IS NOT NULL AND NOT regexp_full_match(plate.text, '\s*'))
SELECT file, plate_idx, box, text FROM plates
