-- Recogniser labels, unknown count and plate-format flag per plate text.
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
l AS (SELECT file, plate_idx, text,
             list_transform(range(1, length(text) + 1),
                            lambda i: coalesce(list_position(['0','1','2','3','4','5','6','7','8','9','A','B','C','E','H','K','M','O','P','T','X','Y'],
                                                             substr(text, i, 1)), 0)::INT) AS label
      FROM plates)
SELECT file, plate_idx, text, label, len(label)::INT AS label_len,
       len(list_filter(label, lambda v: v = 0))::INT AS unknown,
       regexp_full_match(text, '[ABEKMHOPCTYX][0-9]{3}[ABEKMHOPCTYX]{2}[0-9]{2,3}') AS format_ok
FROM l
