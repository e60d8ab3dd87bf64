-- Coordinate-wise mean of every model's test prediction per image, NaN left out.
WITH p AS (SELECT file_name, points FROM landmark_predictions WHERE split = 'test'),
c AS (SELECT file_name, generate_subscripts(points, 1) AS i, unnest(points) AS v FROM p),
m AS (SELECT file_name, i, avg(CASE WHEN isnan(v) THEN NULL ELSE v::DOUBLE END) AS v FROM c GROUP BY file_name, i),
a AS (SELECT file_name, list(v ORDER BY i) AS points FROM m GROUP BY file_name)
SELECT a.file_name, r.runs, a.points
FROM a JOIN (SELECT file_name, count(*)::INT AS runs FROM p GROUP BY file_name) r USING (file_name)
