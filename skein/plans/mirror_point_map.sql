-- The point nearest to each point's mirrored place in the mean face.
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
p AS (SELECT file_name, unnest(range(0, 971))::INT AS point, unnest(points) AS p FROM annotations),
box AS (SELECT file_name, min(p.x) AS x0, max(p.x) AS x1, min(p.y) AS y0, max(p.y) AS y1 FROM p GROUP BY file_name),
means AS (
  SELECT point, avg((p.x - x0) / (x1 - x0)::DOUBLE) AS u, avg((p.y - y0) / (y1 - y0)::DOUBLE) AS v
  FROM p JOIN box USING (file_name) WHERE x1 > x0 AND y1 > y0 GROUP BY point),
away AS (
  SELECT a.point, b.point AS other, sqrt(pow(1 - a.u - b.u, 2) + pow(a.v - b.v, 2)) AS d FROM means a, means b),
least AS (SELECT point, min(d) AS d FROM away GROUP BY point),
partners AS (
  SELECT a.point, min(a.other) AS partner FROM away a JOIN least l ON a.point = l.point AND a.d <= l.d + 1e-9 GROUP BY a.point)
SELECT m.point, m.u AS mean_u, m.v AS mean_v, p.partner, back.partner = m.point AS mutual
FROM means m JOIN partners p ON m.point = p.point JOIN partners back ON back.point = p.partner
