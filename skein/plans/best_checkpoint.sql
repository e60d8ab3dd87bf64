-- Epoch with the lowest validation mse per run, the earliest on ties.
WITH lines AS (
  SELECT line_no, line, string_split(regexp_replace(line, '[\r\t]+$', ''), chr(9)) AS f FROM landmark_lines),
valid AS (
  SELECT line_no, f FROM lines
  WHERE NOT starts_with(line, 'file_name' || chr(9)) AND len(f) = 1943 AND f[1] <> ''
    AND list_bool_and(list_transform(f[2:1943], lambda v: regexp_full_match(v, '-?[0-9]+')))),
ann AS (
  SELECT f[1] AS file_name, min(line_no) AS line_no, arg_min(f, line_no) AS f FROM valid GROUP BY f[1]),
annotations AS (
  SELECT file_name, line_no,
         list_transform(range(0, 971), lambda i: {'x': f[2 * i + 2]::INT, 'y': f[2 * i + 3]::INT}) AS points
  FROM ann),
pred AS (SELECT * FROM landmark_predictions WHERE split = 'val'),
j AS (
  SELECT p.run_name, p.epoch, p.points AS pp,
         flatten(list_transform(a.points, lambda q: [q.x * p.scale_coef - p.margin_x, q.y * p.scale_coef - p.margin_y])) AS truth
  FROM pred p JOIN annotations a USING (file_name)),
d AS (
  SELECT run_name, epoch,
         list_filter(list_transform(range(1, len(pp) + 1), lambda i: CASE WHEN isnan(pp[i]) THEN NULL ELSE pp[i]::DOUBLE - truth[i] END),
                     lambda x: x IS NOT NULL) AS diffs
  FROM j),
loss AS (
  SELECT run_name, epoch, count(*)::BIGINT AS rows,
         sum(list_sum(list_transform(diffs, lambda x: x * x))) / sum(len(diffs)) AS mse,
         sum(list_sum(list_transform(diffs, lambda x: abs(x)))) / sum(len(diffs)) AS mae
  FROM d GROUP BY run_name, epoch)
SELECT run_name, arg_min(epoch, (mse, epoch)) AS epoch, min(mse) AS mse FROM loss GROUP BY run_name
