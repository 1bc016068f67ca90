WITH texts AS (
    SELECT embedding_input_string AS input_text, count(DISTINCT line_id) AS line_count
    FROM ${order_texts}
    WHERE embedding_input_string IS NOT NULL
    GROUP BY ALL
)
SELECT input_text, line_count, count(call_id) AS attempts,
       last(error ORDER BY called_at, call_id) AS last_error
FROM texts
LEFT JOIN ${checked_calls} USING (input_text)
GROUP BY input_text, line_count
HAVING count(*) FILTER (usable) = 0
