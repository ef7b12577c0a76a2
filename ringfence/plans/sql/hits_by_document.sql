-- with: logged_hits, sound_chunks
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY min(rank)) AS document_rank, path,
       count(*) AS n_hits, min(rank) AS best_rank, string_agg(chunk_id, ',' ORDER BY rank) AS chunk_ids
FROM logged_hits JOIN sound_chunks USING (chunk_id) GROUP BY request_id, path
