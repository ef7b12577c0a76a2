-- with: sound_chunks
SELECT *, true AS alive, 0::BIGINT AS commit_version, NULL::BIGINT AS change_id, '-infinity'::TIMESTAMPTZ AS committed_at
FROM sound_chunks
UNION ALL
SELECT path, chunked_text, chunk_id, departments, change_type != 'delete' AND chunked_text IS NOT NULL,
       commit_version, change_id, committed_at
FROM chunk_changes
WHERE chunk_id IS NOT NULL AND change_type IN ('insert', 'update_postimage', 'delete')
