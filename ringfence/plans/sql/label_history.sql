-- with: chunks_by_version
SELECT chunk_id, min(version) AS from_version,
       nullif(max(version), (SELECT greatest(max(commit_version), 42) FROM chunk_images)) + 1 AS to_version, departments
FROM (SELECT *, version - row_number() OVER (PARTITION BY chunk_id, departments ORDER BY version) AS run FROM chunks_by_version)
GROUP BY chunk_id, departments, run
