-- with: vector_distances
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id) AS rank, chunk_id, distance
FROM vector_distances WHERE is_visible QUALIFY rank <= 5
