-- with: parsed_requests, format_context
SELECT request_id, unnest([1, 2]::BIGINT[]) AS message_no, unnest(['system', 'user']) AS role,
       unnest([E'Answer the question from the relevant passages only.\n\nContext: ' || coalesce(context, ''), question]) AS content
FROM parsed_requests LEFT JOIN format_context USING (request_id) WHERE error IS NULL
