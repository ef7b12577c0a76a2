-- with: logged_hits, sound_chunks
SELECT request_id, rank, chunk_id, 'Passage: ' || chunked_text || chr(10) AS passage,
       '[' || coalesce(path, '') || '] ' || chunked_text || chr(10) AS cited_passage
FROM logged_hits JOIN sound_chunks USING (chunk_id)
