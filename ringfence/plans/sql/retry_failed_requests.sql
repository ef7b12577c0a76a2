-- with: chat_answers, parse_responses
WITH retried AS (
    SELECT request_id, 'retry' AS origin, answer, error FROM chat_answers
    WHERE error IS NULL AND request_id NOT IN (SELECT request_id FROM parse_responses WHERE error IS NULL)
)
FROM retried UNION ALL SELECT request_id, 'log', answer, error FROM parse_responses ANTI JOIN retried USING (request_id)
