-- with: sound_chunks, parsed_requests
WITH uses AS (
    SELECT label, count(chunk_id) AS n_chunks, count(DISTINCT path) AS n_documents, count(DISTINCT request_id) AS n_requests
    FROM (SELECT departments AS label, chunk_id, path FROM sound_chunks
          UNION ALL BY NAME SELECT unnest(labels) AS label, request_id FROM parsed_requests)
    WHERE label IS NOT NULL GROUP BY label
)
SELECT *, (SELECT first(b.label ORDER BY b.n_chunks DESC, b.label) FROM uses AS b
           WHERE trim(lower(b.label), ' ') = trim(lower(a.label), ' ') AND b.n_chunks > a.n_chunks) AS likely_meant
FROM uses AS a
