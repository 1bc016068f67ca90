WITH answers AS (
    SELECT * EXCLUDE (vendor) FROM ${parsed_calls}
    WHERE model_version = '1'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT request_id, vendor, (SELECT model_name FROM judge_models WHERE model_version = '1') AS model_name,
       CASE WHEN call_id IS NULL THEN 'Error: no reply'
            WHEN error IS NOT NULL THEN 'Error: ' || error
            WHEN NOT readable THEN 'Error: unreadable reply'
            ELSE response END AS response,
       is_outlier AS model_prediction
FROM judge_requests
LEFT JOIN answers USING (request_id)
