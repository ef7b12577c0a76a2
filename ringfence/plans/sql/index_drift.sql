-- with: current_chunks, usable_vectors
SELECT * FROM (
    SELECT chunk_id, unnest(CASE
               WHEN v.chunk_id IS NULL THEN ['missing']
               WHEN c.chunk_id IS NULL THEN ['orphan']
               ELSE [if(v.departments IS DISTINCT FROM c.departments, 'stale_label', NULL),
                     if(v.path IS DISTINCT FROM c.path, 'stale_path', NULL),
                     if(v.chunk_id NOT IN (SELECT chunk_id FROM usable_vectors), 'bad_vector', NULL)] END) AS problem,
           v.departments AS index_departments, c.departments AS table_departments
    FROM chunk_vectors AS v FULL JOIN current_chunks AS c USING (chunk_id)
) WHERE problem IS NOT NULL
