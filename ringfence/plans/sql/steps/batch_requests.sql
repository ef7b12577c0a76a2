SELECT question_id AS request_id, question, [department] AS labels,
       NULL::VARCHAR[] AS paths, NULL::VARCHAR[] AS texts, NULL::VARCHAR[] AS ids,
       CASE WHEN question IS NULL THEN 'bad_messages' WHEN department IS NULL THEN 'bad_filters' END AS error
FROM batch_questions
