-- with: sound_chunks, logged_hits
SELECT path, count(DISTINCT chunk_id) AS n_chunks, count(rank) AS n_hits, count(*) FILTER (rank = 1) AS n_first,
       count(DISTINCT request_id) AS n_requests, count(DISTINCT h.chunk_id) AS n_served_chunks, max(replied_at) AS last_served_at
FROM sound_chunks LEFT JOIN (FROM logged_hits WHERE status_code = 200) AS h USING (chunk_id) WHERE path IS NOT NULL GROUP BY path
