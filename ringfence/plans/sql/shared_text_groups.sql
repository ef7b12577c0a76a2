WITH RECURSIVE links AS (
    SELECT DISTINCT a.path, b.path AS other FROM chunks AS a JOIN chunks AS b USING (chunked_text)
    WHERE chunked_text != '' AND a.path != b.path
), reached AS (
    SELECT DISTINCT path, path AS other FROM chunks WHERE path IS NOT NULL
    UNION
    SELECT reached.path, links.other FROM reached JOIN links ON links.path = reached.other
), members AS (
    SELECT path, min(other) AS group_path FROM reached GROUP BY path
)
SELECT * FROM members
JOIN (SELECT group_path, count(DISTINCT path) AS n_documents, count(DISTINCT [departments]) AS n_labels
      FROM members JOIN chunks USING (path) GROUP BY group_path) USING (group_path)
