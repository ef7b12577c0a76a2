-- with: sound_chunks AS corpus, parsed_requests AS asked, visible
SELECT request_id, count(chunk_id) AS n_visible, count(DISTINCT path) AS n_documents,
       count(DISTINCT departments) AS n_labels, min(chunk_id) AS first_chunk_id
FROM asked LEFT JOIN visible USING (request_id) LEFT JOIN corpus USING (chunk_id) WHERE error IS NULL GROUP BY request_id
