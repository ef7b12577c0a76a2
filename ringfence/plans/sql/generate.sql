-- with: build_prompt
SELECT request_id, if(fits, coalesce(array_to_string(words[1:1500], ' '), ''), NULL) AS answer,
       if(fits, coalesce(len(words), 0) > 1500, NULL) AS truncated, if(fits, NULL, 'too_long') AS error
FROM (SELECT request_id, sum(len(regexp_extract_all(content, '[^ \t\r\n]+'))) <= 2000 AS fits FROM build_prompt GROUP BY request_id)
LEFT JOIN (SELECT request_id, regexp_extract_all(context, '[^ \t\r\n]+') AS words FROM format_context) USING (request_id)
