WITH lines AS (
    SELECT doc_id, source, number, line, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))
), judged AS (
    SELECT *, trimmed IN (
        SELECT trimmed FROM lines WHERE trimmed != '' GROUP BY trimmed HAVING count(DISTINCT source) >= 10
    ) AS removed
    FROM lines
)
SELECT doc_id,
       count(number) AS n_lines,
       count(number) FILTER (removed) AS n_removed,
       CASE WHEN count(number) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
