-- with: parsed_requests, logged_hits, sound_chunks
SELECT caller_id, departments, count(DISTINCT request_id) AS n_requests, count(DISTINCT chunk_id) AS n_chunks,
       count(DISTINCT path) AS n_documents, min(received_at) AS first_at, max(received_at) AS last_at
FROM parsed_requests JOIN logged_hits USING (request_id) JOIN sound_chunks USING (chunk_id) WHERE labels IS NULL GROUP BY 1, 2
