-- Valid decoded images with folder, file name and buffer length.
SELECT path, split_part(path, '/', -3) || '/' || split_part(path, '/', -2) AS folder,
       split_part(path, '/', -1) AS file_name, height, width, color, octet_length(data)::BIGINT AS bytes
FROM photos
WHERE data IS NOT NULL AND channels = 3 AND height > 0 AND width > 0
  AND octet_length(data) = height * width * channels
