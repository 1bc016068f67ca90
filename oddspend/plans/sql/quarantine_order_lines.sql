SELECT line_id, vendor_name,
       CASE WHEN vendor_name IS NULL THEN 'no_vendor'
            WHEN embedding_output IS NULL THEN 'no_vector'
            WHEN len(embedding_output) <> 64 THEN 'wrong_length'
            WHEN list_count(embedding_output) < 64 THEN 'null_value'
            ELSE 'not_finite' END AS problem,
       len(embedding_output)::INTEGER AS vector_length
FROM ${checked_lines}
WHERE vendor_name IS NULL OR NOT usable
