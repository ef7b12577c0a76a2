-- with: csv_records
WITH rows AS (
    SELECT DISTINCT path, chunked_text, chunk_id, departments, export_no FROM csv_records WHERE well_formed AND export_no IN (1, 2)
), sets AS (
    SELECT chunk_id, list_sort(list([path, chunked_text, departments]) FILTER (export_no = 1)) AS older,
           list_sort(list([path, chunked_text, departments]) FILTER (export_no = 2)) AS newer
    FROM rows GROUP BY chunk_id
)
SELECT path, chunked_text, chunk_id, departments,
       CASE WHEN older IS NULL THEN 'insert' WHEN newer IS NULL THEN 'delete'
            WHEN export_no = 1 THEN 'update_preimage' ELSE 'update_postimage' END AS change_type,
       1::BIGINT AS commit_version
FROM rows JOIN sets USING (chunk_id) WHERE older IS DISTINCT FROM newer
