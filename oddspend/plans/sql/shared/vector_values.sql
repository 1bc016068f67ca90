SELECT vendor_name, ordered_at, unnest(range(64))::INTEGER AS dim, unnest(embedding_output) AS value
FROM ${checked_lines}
WHERE usable AND vendor_name IS NOT NULL
