-- with: parsed_requests
SELECT * REPLACE (coalesce(error, if(labels IS NULL, 'denied', NULL)) AS error) FROM parsed_requests
