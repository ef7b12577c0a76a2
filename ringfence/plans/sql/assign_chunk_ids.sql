-- with: document_chunks
SELECT path, chunk_no, md5(chunked_text) AS content_id, chunk_id AS scoped_id,
       count(*) OVER same_text AS n_same, count(DISTINCT [departments]) OVER same_text AS n_labels
FROM document_chunks WINDOW same_text AS (PARTITION BY chunked_text)
