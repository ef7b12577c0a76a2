-- with: parsed_requests
SELECT * REPLACE (unnest(['-infinity', 'infinity']::TIMESTAMPTZ[]) AS received_at) FROM parsed_requests
