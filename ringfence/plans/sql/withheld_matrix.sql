-- with: sound_chunks AS corpus, parsed_requests AS asked, reachable_targets
SELECT asked_label, departments AS owner_label, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (request_id NOT IN (SELECT request_id FROM reachable_targets)) AS n_unanswerable,
       count(DISTINCT chunk_id) AS n_chunks
FROM (SELECT request_id, chunk_id, departments, unnest(if(len(labels) = 0, [NULL], labels)) AS asked_label
      FROM verdicts JOIN asked USING (request_id) JOIN corpus USING (chunk_id)
      WHERE relevant AND labels IS NOT NULL AND list_contains(labels, departments) IS NOT TRUE)
GROUP BY ALL
