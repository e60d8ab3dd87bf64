-- Length, digest and state of every photo's bytes.
SELECT path, octet_length(data)::BIGINT AS bytes, sha256(data) AS digest,
       CASE WHEN data IS NULL THEN 'missing' WHEN octet_length(data) = height::BIGINT * width * channels THEN 'complete' ELSE 'damaged' END AS status
FROM photos
