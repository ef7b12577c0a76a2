-- with: sound_chunks AS corpus, parsed_requests AS asked, visible, logged_hits
SELECT request_id, rank, chunk_id, caller_id,
       CASE WHEN error IS NOT NULL THEN 'invalid_request' WHEN corpus.chunk_id IS NULL THEN 'unknown_chunk'
            ELSE 'outside_filter' END AS reason
FROM logged_hits JOIN asked USING (request_id) LEFT JOIN corpus USING (chunk_id) ANTI JOIN visible USING (request_id, chunk_id)
