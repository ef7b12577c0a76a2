WITH latest AS (
    SELECT *, string_split(doc_text, chr(10)) AS lines FROM source_docs
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, revision_id DESC) = 1 AND NOT removed
), pieces AS (
    SELECT path, chunk_no, departments, revision_id, array_to_string(lines[48 * chunk_no + 1:48 * chunk_no + 64], chr(10)) AS chunked_text
    FROM (SELECT *, unnest(range(len(lines) // 48 + 1)) AS chunk_no FROM latest)
    WHERE chunk_no = 0 OR len(lines) > 48 * chunk_no + 16
)
SELECT *, md5(path || chr(10) || chunk_no || chr(10) || chunked_text) AS chunk_id
FROM pieces WHERE regexp_matches(chunked_text, '[^ \t\r\n]')
