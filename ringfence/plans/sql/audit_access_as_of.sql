-- with: sound_chunks AS corpus, parsed_requests AS asked, visible, logged_hits, chunk_images
WITH in_force AS (
    SELECT request_id, rank, h.chunk_id, coalesce(alive, false) AS existed, if(alive, i.departments, NULL) AS label,
           alive AND (labels IS NULL OR list_contains(labels, departments)) AND (paths IS NULL OR list_contains(paths, path))
                 AND (texts IS NULL OR list_contains(texts, chunked_text)) AND (ids IS NULL OR list_contains(ids, h.chunk_id)) AS fine
    FROM logged_hits AS h JOIN asked USING (request_id)
    LEFT JOIN chunk_images AS i ON i.chunk_id = h.chunk_id AND committed_at <= received_at
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, rank ORDER BY commit_version DESC, change_id DESC) = 1
)
SELECT request_id, rank, chunk_id, existed, label AS departments,
       CASE WHEN corpus.chunk_id IS NULL THEN 'unknown_chunk' WHEN visible.chunk_id IS NULL THEN 'filter_ignored'
            ELSE 'stale_index' END AS cause
FROM in_force LEFT JOIN corpus USING (chunk_id) LEFT JOIN visible USING (request_id, chunk_id) WHERE fine IS NOT TRUE
