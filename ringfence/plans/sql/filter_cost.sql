-- with: filtered_knn_join
WITH unfiltered AS (
    SELECT * FROM vector_distances QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id) <= 5
), hidden AS (
    SELECT DISTINCT ON (query_id) * FROM unfiltered WHERE NOT is_visible ORDER BY distance, chunk_id
)
SELECT query_id, (SELECT count(*) FROM filtered_knn_join AS f WHERE f.query_id = q.query_id) AS n_hits,
       (SELECT min(distance) FROM filtered_knn_join AS f WHERE f.query_id = q.query_id) AS best_distance,
       (SELECT count(*) FROM unfiltered AS u WHERE u.query_id = q.query_id AND u.is_visible) AS n_open_visible,
       chunk_id AS hidden_id, departments AS hidden_departments, distance AS hidden_distance
FROM usable_queries AS q LEFT JOIN hidden USING (query_id)
WHERE allowed_departments IS NOT NULL OR allowed_paths IS NOT NULL
