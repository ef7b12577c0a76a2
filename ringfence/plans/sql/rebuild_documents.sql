WITH RECURSIVE pieces AS (
    SELECT DISTINCT path, md5(chunked_text) AS hash, string_split(chunked_text, chr(10)) AS lines
    FROM chunks WHERE path IS NOT NULL AND chunked_text IS NOT NULL
), follows AS (
    SELECT path, a.hash AS earlier, b.hash AS later,
           list_max([n FOR n IN range(2, least(21, len(a.lines), len(b.lines))) IF a.lines[-n:] = b.lines[:n]]) AS overlap
    FROM pieces AS a JOIN pieces AS b USING (path) WHERE a.hash != b.hash
), links AS (
    SELECT * FROM follows WHERE overlap IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY path, earlier) = 1 AND count(*) OVER (PARTITION BY path, later) = 1
), chained AS (
    SELECT path, hash AS first_hash, hash, 0 AS position, 0::BIGINT AS overlap
    FROM pieces ANTI JOIN (SELECT path, later AS hash FROM links) USING (path, hash)
    UNION ALL
    SELECT links.path, first_hash, later, position + 1, links.overlap
    FROM chained JOIN links ON links.path = chained.path AND earlier = hash
)
SELECT path, coalesce(first_hash, hash) AS first_hash, count(*) AS n_chunks,
       array_to_string(flatten(list(lines[coalesce(overlap, 0) + 1:] ORDER BY position)), chr(10)) AS doc_text
FROM pieces LEFT JOIN chained USING (path, hash) GROUP BY 1, 2
