-- with: usable_vectors, usable_queries
SELECT query_id, chunk_id, departments, list_distance(q.embedding, c.embedding) ** 2 AS distance,
       coalesce((allowed_departments IS NULL OR list_contains(allowed_departments, departments))
                AND (allowed_paths IS NULL OR list_contains(allowed_paths, path)), false) AS is_visible
FROM usable_queries AS q, usable_vectors AS c
