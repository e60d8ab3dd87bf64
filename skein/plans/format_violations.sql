-- Two-view decoded plates whose text breaks the plate format.
WITH first AS (
  SELECT file, det_idx, view, arg_min(logits, logit_id) AS l FROM plate_logits GROUP BY file, det_idx, view),
views AS (
  SELECT file, det_idx, max(l) FILTER (WHERE view = 'box') AS box, max(l) FILTER (WHERE view = 'warp') AS warp
  FROM first GROUP BY file, det_idx),
summed AS (
  SELECT file, det_idx,
         CASE WHEN box IS NULL THEN list_transform(warp, lambda r: list_transform(r, lambda x: x::DOUBLE))
              WHEN warp IS NULL THEN list_transform(box, lambda r: list_transform(r, lambda x: x::DOUBLE))
              ELSE list_transform(range(1, len(box) + 1), lambda i:
                     list_transform(range(1, len(box[i]) + 1), lambda j: box[i][j]::DOUBLE + warp[i][j]::DOUBLE)) END AS l
  FROM views),
cls AS (SELECT file, det_idx, list_transform(l, lambda s: list_position(s, list_max(s)) - 1) AS c FROM summed),
decoded AS (
  SELECT file, det_idx,
         array_to_string(list_transform(list_filter(c, lambda x, i: x <> 0 AND (i = 1 OR x <> c[i - 1])),
                                        lambda x: substr('0123456789ABCEHKMOPTXY', x, 1)), '') AS text
  FROM cls)
SELECT file, det_idx, text, length(text)::INT AS length FROM decoded
WHERE NOT regexp_full_match(text, '[ABEKMHOPCTYX][0-9]{3}[ABEKMHOPCTYX]{2}[0-9]{2,3}')
