-- Blended test predictions restored to image pixels; requested points in order, truncated.
WITH p AS (SELECT * FROM landmark_predictions WHERE split = 'test'),
c AS (SELECT file_name, generate_subscripts(points, 1) AS i, unnest(points) AS v FROM p),
m AS (SELECT file_name, i, avg(CASE WHEN isnan(v) THEN NULL ELSE v::DOUBLE END) AS v FROM c GROUP BY file_name, i),
blend AS (SELECT file_name, list(v ORDER BY i) AS points FROM m GROUP BY file_name),
frames AS (SELECT file_name, arg_min({'f': scale_coef, 'mx': margin_x, 'my': margin_y}, pred_id) AS fr
           FROM p GROUP BY file_name),
restored AS (
  SELECT b.file_name,
         list_transform(range(0, len(b.points) // 2), lambda i:
           {'x': (b.points[2 * i + 1] + fr.fr.mx) / fr.fr.f, 'y': (b.points[2 * i + 2] + fr.fr.my) / fr.fr.f}) AS pts
  FROM blend b JOIN frames fr USING (file_name)),
req AS (SELECT DISTINCT file_name, from_json(trim(point_ids), '["INTEGER"]') AS ids FROM point_requests),
picked AS (SELECT r.file_name, list_transform(r.ids, lambda i: s.pts[i + 1]) AS sel
           FROM req r JOIN restored s USING (file_name))
SELECT file_name,
       trunc(sel[1].x)::INT AS Point_M0_X, trunc(sel[1].y)::INT AS Point_M0_Y,
       trunc(sel[2].x)::INT AS Point_M1_X, trunc(sel[2].y)::INT AS Point_M1_Y,
       trunc(sel[3].x)::INT AS Point_M2_X, trunc(sel[3].y)::INT AS Point_M2_Y,
       trunc(sel[4].x)::INT AS Point_M3_X, trunc(sel[4].y)::INT AS Point_M3_Y,
       trunc(sel[5].x)::INT AS Point_M4_X, trunc(sel[5].y)::INT AS Point_M4_Y,
       trunc(sel[6].x)::INT AS Point_M5_X, trunc(sel[6].y)::INT AS Point_M5_Y,
       trunc(sel[7].x)::INT AS Point_M6_X, trunc(sel[7].y)::INT AS Point_M6_Y,
       trunc(sel[8].x)::INT AS Point_M7_X, trunc(sel[8].y)::INT AS Point_M7_Y,
       trunc(sel[9].x)::INT AS Point_M8_X, trunc(sel[9].y)::INT AS Point_M8_Y,
       trunc(sel[10].x)::INT AS Point_M9_X, trunc(sel[10].y)::INT AS Point_M9_Y,
       trunc(sel[11].x)::INT AS Point_M10_X, trunc(sel[11].y)::INT AS Point_M10_Y,
       trunc(sel[12].x)::INT AS Point_M11_X, trunc(sel[12].y)::INT AS Point_M11_Y,
       trunc(sel[13].x)::INT AS Point_M12_X, trunc(sel[13].y)::INT AS Point_M12_Y,
       trunc(sel[14].x)::INT AS Point_M13_X, trunc(sel[14].y)::INT AS Point_M13_Y,
       trunc(sel[15].x)::INT AS Point_M14_X, trunc(sel[15].y)::INT AS Point_M14_Y,
       trunc(sel[16].x)::INT AS Point_M15_X, trunc(sel[16].y)::INT AS Point_M15_Y,
       trunc(sel[17].x)::INT AS Point_M16_X, trunc(sel[17].y)::INT AS Point_M16_Y,
       trunc(sel[18].x)::INT AS Point_M17_X, trunc(sel[18].y)::INT AS Point_M17_Y,
       trunc(sel[19].x)::INT AS Point_M18_X, trunc(sel[19].y)::INT AS Point_M18_Y,
       trunc(sel[20].x)::INT AS Point_M19_X, trunc(sel[20].y)::INT AS Point_M19_Y,
       trunc(sel[21].x)::INT AS Point_M20_X, trunc(sel[21].y)::INT AS Point_M20_Y,
       trunc(sel[22].x)::INT AS Point_M21_X, trunc(sel[22].y)::INT AS Point_M21_Y,
       trunc(sel[23].x)::INT AS Point_M22_X, trunc(sel[23].y)::INT AS Point_M22_Y,
       trunc(sel[24].x)::INT AS Point_M23_X, trunc(sel[24].y)::INT AS Point_M23_Y,
       trunc(sel[25].x)::INT AS Point_M24_X, trunc(sel[25].y)::INT AS Point_M24_Y,
       trunc(sel[26].x)::INT AS Point_M25_X, trunc(sel[26].y)::INT AS Point_M25_Y,
       trunc(sel[27].x)::INT AS Point_M26_X, trunc(sel[27].y)::INT AS Point_M26_Y,
       trunc(sel[28].x)::INT AS Point_M27_X, trunc(sel[28].y)::INT AS Point_M27_Y,
       trunc(sel[29].x)::INT AS Point_M28_X, trunc(sel[29].y)::INT AS Point_M28_Y,
       trunc(sel[30].x)::INT AS Point_M29_X, trunc(sel[30].y)::INT AS Point_M29_Y
FROM picked
