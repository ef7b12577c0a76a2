-- with: parsed_requests, held_labels
WITH granted AS (
    SELECT request_id, list_sort(list(departments)) AS held
    FROM parsed_requests JOIN held_labels USING (request_id)
    WHERE error IS NULL AND (labels IS NULL OR list_contains(labels, departments))
    GROUP BY request_id
)
SELECT * REPLACE (coalesce(held, []) AS labels, coalesce(error, if(held IS NULL, 'denied', NULL)) AS error)
FROM parsed_requests LEFT JOIN granted USING (request_id)
