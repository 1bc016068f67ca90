SELECT DISTINCT call_id, item, request_id, model_version,
       list_contains([trim(lower(product), ' ') FOR product IN products], trim(lower(item), ' ')) AS near_match
FROM (SELECT call_id, request_id, model_version, unnest(named) AS item FROM ${parsed_calls})
JOIN ${request_lists} USING (request_id)
WHERE NOT list_contains(products, item)
