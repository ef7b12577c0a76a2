-- with: sound_chunks AS corpus, probe_requests AS asked, ranked_hits
SELECT probe_id, rank, chunk_id, chunked_text, path, distance
FROM ranked_hits JOIN asked USING (request_id) JOIN corpus USING (chunk_id) WHERE asked_as = 'open' AND rank <= 5
