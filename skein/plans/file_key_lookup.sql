-- Photo path from the test folder matched to each detected image by file stem.
WITH files AS (SELECT DISTINCT file FROM detections),
ph AS (SELECT substr(path, strpos(path, 'test/')) AS trimmed FROM photos WHERE strpos(path, 'test/') > 0),
stems AS (
  SELECT regexp_replace(regexp_extract(trimmed, '([^/]*)$', 1), '\.[^.]*$', '') AS stem, min(trimmed) AS photo_path
  FROM ph GROUP BY stem)
SELECT f.file, s.photo_path
FROM files f LEFT JOIN stems s
  ON s.stem = regexp_replace(regexp_extract(f.file, '([^/]*)$', 1), '\.[^.]*$', '')
