SELECT line_id,
       CASE WHEN usable THEN 'kept'
            WHEN vendor_name IS NULL OR psg_description IS NULL THEN 'no_text'
            WHEN embedding IS NULL THEN 'missing'
            ELSE 'filled' END AS state,
       if(usable, embedding_output, embedding) AS embedding_output
FROM ${checked_lines}
LEFT JOIN ${latest_vectors} ON input_text = vendor_name || '_' || psg_description
