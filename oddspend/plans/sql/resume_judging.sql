WITH answers AS (
    SELECT * EXCLUDE (vendor) FROM judge_replies
    WHERE model_version = '1' AND error IS NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY called_at, call_id) = 1
)
SELECT request_id, vendor,
       CASE WHEN call_id IS NULL THEN 'open'
            WHEN epoch_us(called_at) < epoch_us(TIMESTAMP '2025-10-01') THEN 'kept'
            ELSE 'resumed' END AS state,
       call_id, response
FROM judge_requests
LEFT JOIN answers USING (request_id)
