WITH changes AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM embedded_orders ANTI JOIN changes USING (line_id)
UNION ALL BY NAME
SELECT changes.* EXCLUDE (change_id, op, changed_at),
       if(same.line_id IS NULL, embedding, same.embedding_output) AS embedding_output
FROM changes
LEFT JOIN embedded_orders same
       ON same.line_id = changes.line_id
      AND same.vendor_name IS NOT DISTINCT FROM changes.vendor_name
      AND same.psg_description IS NOT DISTINCT FROM changes.psg_description
LEFT JOIN ${latest_vectors} ON input_text = changes.vendor_name || '_' || changes.psg_description
WHERE op <> 'delete'
