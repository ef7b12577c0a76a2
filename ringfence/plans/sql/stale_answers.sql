-- with: logged_hits, current_chunks
WITH sources AS (
    SELECT request_id, chunk_id, chunked_text, departments FROM logged_hits JOIN chunk_images USING (chunk_id)
    WHERE status_code = 200 AND committed_at <= replied_at
    QUALIFY row_number() OVER (PARTITION BY request_id, chunk_id ORDER BY commit_version DESC, change_id DESC) = 1 AND alive
)
SELECT request_id, count(*) AS n_sources, count(*) - count(c.chunk_id) AS n_deleted,
       count(*) FILTER (s.chunked_text != c.chunked_text) AS n_edited,
       count(c.chunk_id) FILTER (s.departments IS DISTINCT FROM c.departments) AS n_relabelled
FROM sources AS s LEFT JOIN current_chunks AS c USING (chunk_id)
GROUP BY request_id HAVING n_deleted + n_edited + n_relabelled > 0
