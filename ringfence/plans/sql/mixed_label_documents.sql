SELECT *, (sum(n_chunks) OVER (PARTITION BY path))::BIGINT AS n_document_chunks,
       row_number() OVER (PARTITION BY path ORDER BY n_chunks DESC, departments NULLS LAST) = 1 AS is_main
FROM (SELECT path, departments, count(*) AS n_chunks FROM (SELECT DISTINCT * FROM chunks WHERE path IS NOT NULL) GROUP BY 1, 2)
QUALIFY count(*) OVER (PARTITION BY path) > 1
