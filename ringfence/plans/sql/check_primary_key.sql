SELECT *, problem NOT IN ('repeated', 'hash_mismatch') AS blocks_indexing
FROM (SELECT chunk_id, CASE
             WHEN chunk_id IS NULL THEN 'null_key'
             WHEN count(DISTINCT [departments]) > 1 THEN 'label_conflict'
             WHEN count(DISTINCT [path, chunked_text]) > 1 THEN 'row_conflict'
             WHEN count(chunked_text) = 0 THEN 'null_text'
             WHEN count(*) > 1 THEN 'repeated'
             WHEN chunk_id != min(md5(chunked_text)) THEN 'hash_mismatch' END AS problem,
             count(*) AS n_rows, count(DISTINCT [departments]) AS n_labels,
             count(DISTINCT [path]) AS n_paths, count(DISTINCT [chunked_text]) AS n_texts
      FROM chunks GROUP BY chunk_id)
WHERE problem IS NOT NULL
