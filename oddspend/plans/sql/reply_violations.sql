WITH checked AS (
    SELECT call_id, model_version,
           NOT readable AS not_json_object,
           readable AND outliers_type IS NULL AS outliers_missing,
           readable AND calls.reason_type IS NULL AS reason_missing,
           calls.outliers_type <> 'ARRAY' OR len(named) < len(outliers) AS outliers_type,
           calls.reason_type <> 'VARCHAR' AS reason_type,
           flag_type IS NOT NULL AND coalesce(flag_number NOT IN (0, 1), true) AS is_outlier_value,
           (flag_number = 1 AND len(outliers) = 0) OR (flag_number = 0 AND len(outliers) > 0) AS contradiction
    FROM ${parsed_calls} calls
    WHERE error IS NULL
)
SELECT call_id, violation, model_version
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (call_id, model_version)) INTO NAME violation VALUE found)
WHERE found
