SELECT request_id, model_version, count(*) AS votes, count(*) FILTER (is_outlier = 1) AS positive_votes,
       (avg(is_outlier) > 0.5)::INTEGER AS is_outlier, count(DISTINCT is_outlier) = 1 AS unanimous
FROM ${parsed_calls}
WHERE is_outlier IS NOT NULL
GROUP BY request_id, model_version
HAVING count(*) > 1
