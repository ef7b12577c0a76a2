-- with: parsed_requests
SELECT DISTINCT request_id, filter_column, unnest(if(len(items) > 0, items, [NULL])) AS allowed_value, 5::BIGINT AS k, 'ann' AS query_type
FROM (SELECT request_id, unnest(if(filtered, names, [NULL])) AS filter_column, unnest(allowed) AS items
      FROM parsed_requests WHERE error IS NULL)
