-- with: chunks_by_version
SELECT chunk_id, CASE WHEN a.version IS NULL THEN 'insert' WHEN b.version IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       a.path AS old_path, b.path AS new_path, a.departments AS old_departments, b.departments AS new_departments,
       b.version IS NOT NULL AND a.chunked_text IS DISTINCT FROM b.chunked_text AS needs_embedding
FROM (FROM chunks_by_version WHERE version = 14) AS a FULL JOIN (FROM chunks_by_version WHERE version = 42) AS b USING (chunk_id)
WHERE [a.path, a.chunked_text, a.departments] IS DISTINCT FROM [b.path, b.chunked_text, b.departments]
