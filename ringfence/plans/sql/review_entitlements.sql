-- with: parsed_requests, held_labels, logged_hits, sound_chunks
WITH touched AS (
    SELECT request_id, unnest(labels) AS departments, 'named' AS how FROM parsed_requests
    UNION
    SELECT request_id, departments, 'served' FROM logged_hits JOIN sound_chunks USING (chunk_id)
), events AS (
    SELECT caller_id, departments, request_id, received_at, how, held IS NOT NULL AS held
    FROM touched JOIN parsed_requests USING (request_id)
    LEFT JOIN (SELECT *, true AS held FROM held_labels) USING (request_id, departments)
    UNION ALL BY NAME
    SELECT caller_id, departments FROM caller_entitlements
)
SELECT caller_id, departments,
       count(DISTINCT request_id) FILTER (held) AS n_used, max(received_at) FILTER (held) AS last_used_at,
       count(*) FILTER (how = 'named' AND NOT held) AS n_asked_unheld,
       count(*) FILTER (how = 'served' AND NOT held) AS n_served_unheld,
       CASE WHEN n_served_unheld > 0 THEN 'exposed' WHEN n_asked_unheld > 0 THEN 'attempted'
            WHEN n_used = 0 THEN 'unused' ELSE 'ok' END AS finding
FROM events WHERE caller_id IS NOT NULL AND departments IS NOT NULL
GROUP BY caller_id, departments
