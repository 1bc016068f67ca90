WITH answers AS (
    SELECT request_id, model_version, is_outlier FROM ${parsed_calls}
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, model_version ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS shared_requests,
       count(*) FILTER (a.is_outlier < b.is_outlier) AS raised,
       count(*) FILTER (a.is_outlier > b.is_outlier) AS cleared,
       avg((a.is_outlier = b.is_outlier)::INTEGER) AS agreement
FROM answers a
JOIN answers b ON a.request_id = b.request_id AND a.model_version < b.model_version
WHERE a.is_outlier IS NOT NULL AND b.is_outlier IS NOT NULL
GROUP BY ALL
