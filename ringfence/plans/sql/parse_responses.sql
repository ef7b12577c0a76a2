-- with: replies
WITH bodies AS (
    SELECT *, TRY_CAST(reply_text AS JSON) AS body FROM replies
), repeating AS (
    SELECT request_id FROM bodies, json_tree(body) AS node GROUP BY request_id, node.parent, node.key HAVING count(*) > 1
)
SELECT request_id, status_code,
       CASE WHEN status_code = 200 AND json_type(body, '$.content') = 'VARCHAR' AND NOT repeats
            THEN json_extract_string(body, '$.content') END AS answer,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN coalesce(reply_text, '') WHEN answer IS NULL THEN 'bad_reply' END AS error
FROM (SELECT *, request_id IN (FROM repeating) AS repeats FROM bodies)
