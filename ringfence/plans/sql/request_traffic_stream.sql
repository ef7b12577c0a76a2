-- with: parsed_requests
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       CASE WHEN error IS NOT NULL THEN 'invalid' WHEN labels IS NULL THEN 'open'
            ELSE ['empty', 'single', 'multiple'][least(len(list_distinct(labels)), 2) + 1] END AS kind,
       count(*) AS n_requests
FROM parsed_requests GROUP BY 1, 2
