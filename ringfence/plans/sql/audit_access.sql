-- with: current_chunks AS corpus, parsed_requests AS asked, visible, logged_hits
SELECT request_id, departments, count(*) AS n_hits, count(*) - count(corpus.chunk_id) AS n_gone,
       count(*) - count(visible.chunk_id) AS n_violations
FROM logged_hits JOIN asked USING (request_id) LEFT JOIN corpus USING (chunk_id) LEFT JOIN visible USING (request_id, chunk_id)
GROUP BY 1, 2
