-- Usable photos named by a valid annotation line.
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
          FROM good GROUP BY file_name)
SELECT path, file_name FROM good WHERE file_name IN (SELECT file_name FROM annotations)
