-- with: chunk_images
SELECT path, chunked_text, chunk_id, departments, commit_version AS last_version
FROM chunk_images
QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY commit_version DESC, change_id DESC) = 1 AND alive
