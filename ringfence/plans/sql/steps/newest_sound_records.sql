-- with: csv_records
SELECT * FROM (SELECT DISTINCT path, chunked_text, chunk_id, departments FROM csv_records WHERE export_no = 2 AND well_formed)
QUALIFY count(*) OVER (PARTITION BY chunk_id) = 1 AND chunked_text IS NOT NULL AND chunk_id IS NOT NULL
