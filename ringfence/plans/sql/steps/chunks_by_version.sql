-- with: chunk_images
SELECT version, path, chunked_text, chunk_id, departments
FROM (SELECT unnest(range(greatest(max(commit_version), 42) + 1)) AS version FROM chunk_images)
JOIN chunk_images ON commit_version <= version
QUALIFY row_number() OVER (PARTITION BY version, chunk_id ORDER BY commit_version DESC, change_id DESC) = 1 AND alive
