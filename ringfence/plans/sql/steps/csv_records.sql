WITH records AS (
    SELECT file_name, export_no, unnest([r FOR r IN regexp_extract_all(csv_text, field || '(?:;' || field || ')*') IF r != ''][2:]) AS record, field
    FROM (SELECT *, '(?:"(?:[^"]|"")*"?)?[^;\n]*' AS field FROM chunk_files)
), split AS (
    SELECT *, [nullif(if(f LIKE '"%', regexp_replace(f[2:], '"("?)', '\1', 'g'), f), '')
               FOR f IN regexp_extract_all(';' || record, ';(' || field || ')', 1)] AS fields
    FROM records
)
SELECT file_name, export_no, len(fields) = 4 AS well_formed,
       fields[1] AS path, fields[2] AS chunked_text, fields[3] AS chunk_id, fields[4] AS departments
FROM split
