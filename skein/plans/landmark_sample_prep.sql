-- Ordered split, shorter side scaled to 128, centre crop, points moved accordingly.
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
good AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, height, width, channels
  FROM photos WHERE data IS NOT NULL AND octet_length(data) = height * width * channels),
photo AS (SELECT file_name, min(path) AS path, arg_min(height, path) AS height, arg_min(width, path) AS width
          FROM good GROUP BY file_name),
pos AS (
  SELECT line_no, row_number() OVER (ORDER BY line_no) AS i, count(*) OVER () AS n
  FROM landmark_lines WHERE NOT starts_with(line, 'file_name' || chr(9))),
s AS (
  SELECT a.file_name, a.line_no, CASE WHEN p.i < floor(0.8 * p.n) THEN 'train' ELSE 'val' END AS split,
         128.0 / least(ph.height, ph.width) AS f, ph.height, ph.width, a.points
  FROM annotations a JOIN pos p USING (line_no) JOIN photo ph USING (file_name)),
samples AS (
  SELECT file_name, line_no, split, f AS scale_coef,
         floor((round_even(width * f, 0) - 128) / 2)::INT AS margin_x,
         floor((round_even(height * f, 0) - 128) / 2)::INT AS margin_y, points
  FROM s)
SELECT file_name, split, scale_coef, margin_x, margin_y,
       list_transform(points, lambda p: {'x': p.x * scale_coef - margin_x, 'y': p.y * scale_coef - margin_y}) AS points
FROM samples
