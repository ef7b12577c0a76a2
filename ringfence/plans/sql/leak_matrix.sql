-- with: parsed_requests, logged_hits, current_chunks
SELECT asked_label, departments AS served_label, count(*) AS n_hits,
       count(DISTINCT request_id) AS n_requests, count(DISTINCT path) AS n_documents
FROM (SELECT *, unnest(if(len(labels) = 0, [NULL], list_distinct(labels))) AS asked_label
      FROM parsed_requests JOIN logged_hits USING (request_id) JOIN current_chunks USING (chunk_id)
      WHERE labels IS NOT NULL AND list_contains(labels, departments) IS NOT TRUE)
GROUP BY 1, 2
