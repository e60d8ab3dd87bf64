-- Pass above 0.95, margin within 0.02 below it, fallback above 0.85 for images with no pass.
WITH d AS (
  SELECT file, list_bool_or(list_transform(scores, lambda s: s::DOUBLE > 0.95)) AS any_pass,
         (generate_subscripts(scores, 1) - 1)::INT AS det_idx, unnest(scores)::DOUBLE AS score
  FROM detections),
r AS (
  SELECT file, det_idx, score,
         CASE WHEN any_pass AND score > 0.95 THEN 'pass'
              WHEN any_pass AND score > 0.95 - 0.02 AND score <= 0.95 THEN 'margin'
              WHEN NOT any_pass AND score > 0.85 THEN 'fallback' END AS rule
  FROM d)
SELECT * FROM r WHERE rule IS NOT NULL
