-- with: csv_records
SELECT file_name, export_no, count(well_formed) AS n_records, count(*) FILTER (NOT well_formed) AS n_malformed,
       count(*) FILTER (well_formed AND path || chunked_text || chunk_id || departments IS NULL) AS n_incomplete,
       count(*) FILTER (well_formed AND chunk_id = md5(chunked_text)) AS n_hash_ok,
       coalesce(sum(length(chunked_text)) FILTER (well_formed), 0)::BIGINT AS text_chars
FROM chunk_files LEFT JOIN csv_records USING (file_name, export_no) GROUP BY ALL
