-- with: render_passage
SELECT request_id, count(passage) AS n_passages, coalesce(string_agg(passage, '' ORDER BY rank), '') AS context
FROM replies LEFT JOIN render_passage USING (request_id) GROUP BY request_id
