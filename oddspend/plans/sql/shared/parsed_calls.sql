WITH calls AS (
    -- DuckDB also accepts trailing commas, NaN and Infinity, so those are looked for outside the strings.
    SELECT DISTINCT *,
           coalesce(
               json_valid(response) AND regexp_matches(response, '^\s*\{') AND NOT regexp_matches(
                   regexp_replace(response, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'),
               false) AND error IS NULL AS readable
    FROM judge_replies
), members AS (
    SELECT call_id, key, type, value
    FROM (SELECT call_id, if(readable, response, '{}') AS body FROM calls), json_each(body)
    QUALIFY row_number() OVER (PARTITION BY call_id, key ORDER BY id DESC) = 1
), keyed AS (
    SELECT calls.*,
           flag.type AS flag_type, lower(flag.value ->> '$') AS flag_text,
           if(flag.type IN ('UBIGINT', 'BIGINT', 'DOUBLE'), try_cast(flag_text AS DOUBLE), NULL) AS flag_number,
           why.type AS reason_type, why.value ->> '$' AS reason,
           listed.type AS outliers_type,
           if(listed.type = 'ARRAY', json_extract(listed.value, '$[*]'), NULL) AS elements
    FROM calls
    LEFT JOIN members flag ON flag.call_id = calls.call_id AND flag.key = 'is_outlier'
    LEFT JOIN members why ON why.call_id = calls.call_id AND why.key = 'reason'
    LEFT JOIN members listed ON listed.call_id = calls.call_id AND listed.key = 'outliers'
)
SELECT *,
       CASE WHEN NOT readable THEN NULL
            WHEN flag_type IS NULL OR flag_number = 0 OR flag_text IN ('false', '0', '0.0') THEN 0
            WHEN flag_number = 1 OR flag_text IN ('true', '1', '1.0') THEN 1 END AS is_outlier,
       [json_extract_string(element, '$') FOR element IN elements] AS outliers,
       [json_extract_string(element, '$') FOR element IN elements IF json_type(element) = 'VARCHAR'] AS named
FROM keyed
