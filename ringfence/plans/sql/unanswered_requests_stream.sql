-- with: replies
SELECT request_id, CASE WHEN replied_at IS NULL THEN 'no_reply' WHEN received_at IS NULL THEN 'no_request'
                        WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
                        WHEN epoch_us(replied_at) - epoch_us(received_at) > 10000000 THEN 'slow' END AS problem,
       status_code, epoch_us(replied_at) - epoch_us(received_at) AS latency_us
FROM (SELECT DISTINCT request_id, received_at FROM chat_requests) FULL JOIN replies USING (request_id) WHERE problem IS NOT NULL
