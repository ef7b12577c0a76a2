-- with: csv_records
SELECT * FROM (
    SELECT DISTINCT path, chunked_text, chunk_id, departments, export_no FROM csv_records WHERE well_formed AND chunk_id IS NOT NULL
    QUALIFY export_no = max(export_no) OVER (PARTITION BY chunk_id)
) QUALIFY count(*) OVER (PARTITION BY chunk_id) = 1
