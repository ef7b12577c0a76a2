SELECT * FROM (SELECT DISTINCT * FROM chunks WHERE chunk_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY chunk_id) = 1 AND chunked_text IS NOT NULL
