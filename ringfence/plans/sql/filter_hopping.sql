-- with: parsed_requests
SELECT caller_id, (received_at AT TIME ZONE 'UTC')::DATE AS request_date, count(*) AS n_requests,
       count(DISTINCT allowed_set) AS n_filters, count(*) FILTER (labels IS NULL) AS n_without_label,
       count(DISTINCT (question, allowed_set)) - count(DISTINCT question) AS n_asked_again
FROM (SELECT *, [list_sort(list_distinct(labels))] AS allowed_set FROM parsed_requests)
WHERE error IS NULL AND caller_id IS NOT NULL
GROUP BY ALL HAVING n_filters > 1
