-- with: chunks_by_version, current_chunks
SELECT a.path, a.chunked_text, chunk_id, a.departments,
       CASE WHEN b.chunk_id IS NULL THEN 'inserted'
            WHEN [a.path, a.chunked_text, a.departments] IS DISTINCT FROM [b.path, b.chunked_text, b.departments] THEN 'updated'
            ELSE 'kept' END AS action
FROM chunks_by_version AS a LEFT JOIN current_chunks AS b USING (chunk_id) WHERE version = 28
