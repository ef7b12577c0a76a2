SELECT probe_id || asked_as AS request_id, *, NULL::VARCHAR AS error,
       CASE asked_as WHEN 'own' THEN [own_department] WHEN 'other' THEN [other_department] END AS labels,
       NULL::VARCHAR[] AS paths, NULL::VARCHAR[] AS texts, NULL::VARCHAR[] AS ids
FROM (SELECT *, unnest(['own', 'other', 'open']) AS asked_as FROM probe_questions)
