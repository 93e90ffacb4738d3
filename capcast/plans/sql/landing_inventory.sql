-- landing inventory: one row per path, earliest delivery's size and id
SELECT path, regexp_extract(path, '[^/]*$', 0) AS file_name,
       arg_min_null(feed, (landed_at, file_id)) AS feed, arg_min_null(size_bytes, (landed_at, file_id)) AS size_bytes,
       count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       arg_min_null(file_id, (landed_at, file_id)) AS first_file_id
FROM landed_files GROUP BY path
