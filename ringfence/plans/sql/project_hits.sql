-- with: sound_chunks AS corpus, batch_requests AS asked, ranked_hits
SELECT request_id AS question_id, rank, chunk_id AS primary_key, chunked_text AS chunk_text, path AS document_uri
FROM ranked_hits JOIN corpus USING (chunk_id) WHERE rank <= 5
