WITH bodies AS (
    SELECT DISTINCT ON (request_id) request_id, received_at, caller_id, TRY_CAST(request_json AS JSON) AS body
    FROM chat_requests
), repeating AS (
    SELECT request_id FROM bodies, json_tree(body) AS node GROUP BY request_id, node.parent, node.key HAVING count(*) > 1
), fields AS (
    SELECT *, json_extract(body, '$.messages[*]') AS messages, json_extract(body, '$.custom_inputs.filters') AS filters,
           coalesce(json_keys(filters), []) AS names, coalesce(json_extract(filters, '$.*'), []) AS given,
           [CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[*]') ELSE [v] END FOR v IN given] AS lists
    FROM bodies
), checked AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' OR request_id IN (FROM repeating) THEN 'bad_json'
        WHEN len(messages) = 0
          OR len([m FOR m IN messages IF json_type(m, '$.role') = 'VARCHAR' AND json_type(m, '$.content') = 'VARCHAR'])
             < len(messages) THEN 'bad_messages'
        WHEN (json_exists(body, '$.custom_inputs') AND json_type(filters) IS DISTINCT FROM 'OBJECT')
          OR len([v FOR v IN flatten(lists) IF json_type(v) IS DISTINCT FROM 'VARCHAR']) > 0 THEN 'bad_filters'
        WHEN NOT list_has_all(['path', 'chunked_text', 'chunk_id', 'departments'], names) THEN 'unknown_column'
        END AS error,
        [[json_extract_string(v, '$') FOR v IN items] FOR items IN lists] AS allowed
    FROM fields
)
SELECT request_id, received_at, caller_id, error,
       json_extract_string(messages[-1], '$.content') AS question, len(messages) AS n_messages, len(names) > 0 AS filtered,
       len([v FOR v IN given IF json_type(v) = 'ARRAY']) > 0 AS has_list, names, allowed,
       allowed[list_position(names, 'path')] AS paths, allowed[list_position(names, 'chunked_text')] AS texts,
       allowed[list_position(names, 'chunk_id')] AS ids, allowed[list_position(names, 'departments')] AS labels
FROM checked WHERE error IS NULL
UNION ALL BY NAME
SELECT request_id, received_at, caller_id, error FROM checked WHERE error IS NOT NULL
