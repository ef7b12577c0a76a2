-- with: sound_chunks, current_chunks
SELECT stage, count(chunk_id) AS n_chunks, count(DISTINCT path) AS n_documents, count(DISTINCT departments) AS n_labels,
       count(chunk_id) - count(departments) AS n_unlabelled,
       count(*) FILTER (NOT regexp_matches(chunked_text, '[\p{L}\p{N}]')) AS n_zero_vectors, 64::BIGINT AS dimension,
       if(stage = 'created', 0, (SELECT coalesce(max(commit_version), 0) FROM chunk_changes)) AS synced_version
FROM (SELECT unnest(['created', 'synced']) AS stage)
LEFT JOIN (SELECT 'created' AS stage, * FROM sound_chunks UNION ALL BY NAME SELECT 'synced' AS stage, * FROM current_chunks) USING (stage)
GROUP BY stage
