SELECT *
FROM ${parsed_calls}
WHERE error IS NULL AND vendor IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vendor, model_version ORDER BY called_at DESC, call_id DESC) = 1
