-- Detections above 0.95 with class name, truncated box and corners (box corners when no quad).
WITH d AS (
  SELECT file, boxes, labels, quads, (generate_subscripts(scores, 1) - 1)::INT AS det_idx,
         unnest(scores)::DOUBLE AS score FROM detections),
k AS (SELECT *, list_transform(boxes[det_idx + 1], lambda v: trunc(v)::INT) AS bbox FROM d WHERE score > 0.95)
SELECT file, det_idx, score, CASE WHEN labels[det_idx + 1] = 1 THEN 'plate' END AS label_name, bbox,
       coalesce(quads[det_idx + 1], [[bbox[1], bbox[2]], [bbox[3], bbox[2]], [bbox[3], bbox[4]], [bbox[1], bbox[4]]]) AS corners
FROM k
