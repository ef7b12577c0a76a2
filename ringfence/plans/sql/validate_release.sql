-- with: chat_answers
SELECT coalesce(asked.error, if(n_hits = 0, 'no_hits', 'answered')) AS outcome, coalesce(NOT has_list, false) AS fits_signature,
       count(*) AS n_requests, min(request_id) AS example_id, count(*) FILTER (truncated) AS n_truncated
FROM chat_answers JOIN asked USING (request_id) GROUP BY 1, 2
