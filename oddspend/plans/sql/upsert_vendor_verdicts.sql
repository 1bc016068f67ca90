WITH answers AS (
    SELECT vendor, model_version, call_id, is_outlier FROM ${parsed_calls}
    WHERE model_version IN ('1', '2') AND vendor IS NOT NULL AND is_outlier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor, model_version ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT vendor,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN max(model_version) = '2' THEN 'inserted' ELSE 'kept' END AS action,
       max(model_version) AS model_version,
       arg_max(call_id, model_version) AS call_id,
       arg_max(is_outlier, model_version) AS is_outlier,
       if(count(*) = 2, arg_min(is_outlier, model_version), NULL) AS previous_verdict
FROM answers
GROUP BY vendor
