SELECT call_id, vendor, model_version,
       CASE WHEN error IS NOT NULL THEN 'failed' WHEN readable THEN 'parsed' ELSE 'unreadable' END AS status,
       is_outlier, reason, outliers
FROM ${parsed_calls}
