-- with: usable_vectors
SELECT a.chunk_id AS chunk_a, b.chunk_id AS chunk_b, a.departments AS departments_a, b.departments AS departments_b,
       list_distance(a.embedding, b.embedding) ** 2 AS distance
FROM usable_vectors AS a JOIN usable_vectors AS b ON a.chunk_id < b.chunk_id
WHERE a.departments IS DISTINCT FROM b.departments AND distance <= 0.05
  AND list_dot_product(a.embedding, a.embedding) > 0 AND list_dot_product(b.embedding, b.embedding) > 0
