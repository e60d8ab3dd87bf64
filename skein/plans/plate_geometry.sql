-- Ordered corners [tl, tr, br, bl] and rectified width and height per plate.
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
k AS (SELECT file, plate_idx, box,
             list_transform(box, lambda p: p[1] + p[2]) AS sums,
             list_transform(box, lambda p: p[2] - p[1]) AS diffs FROM plates),
o AS (SELECT file, plate_idx,
             [box[list_position(sums, list_min(sums))], box[list_position(diffs, list_min(diffs))],
              box[list_position(sums, list_max(sums))], box[list_position(diffs, list_max(diffs))]] AS c
      FROM k)
SELECT file, plate_idx, c AS corners,
       floor(greatest(sqrt((c[2][1] - c[1][1])::DOUBLE ** 2 + (c[2][2] - c[1][2])::DOUBLE ** 2),
                      sqrt((c[3][1] - c[4][1])::DOUBLE ** 2 + (c[3][2] - c[4][2])::DOUBLE ** 2)))::INT AS rect_width,
       floor(greatest(sqrt((c[4][1] - c[1][1])::DOUBLE ** 2 + (c[4][2] - c[1][2])::DOUBLE ** 2),
                      sqrt((c[3][1] - c[2][1])::DOUBLE ** 2 + (c[3][2] - c[2][2])::DOUBLE ** 2)))::INT AS rect_height
FROM o
