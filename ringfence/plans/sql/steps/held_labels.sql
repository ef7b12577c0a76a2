-- with: parsed_requests
SELECT DISTINCT request_id, departments
FROM parsed_requests JOIN caller_entitlements USING (caller_id)
WHERE departments IS NOT NULL AND valid_from <= received_at AND coalesce(received_at < valid_to, true)
