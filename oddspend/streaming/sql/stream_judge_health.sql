SELECT make_timestamp(epoch_us(called_at))::DATE AS call_day, model_version,
       count(*) AS calls,
       count(error) AS failed,
       count(*) FILTER (is_outlier = 1) AS positive,
       count(*) FILTER (is_outlier = 0) AS negative,
       count(*) FILTER (is_outlier IS NULL AND error IS NULL) AS no_verdict,
       count(error) / count(*) AS failure_rate
FROM ${parsed_calls}
GROUP BY ALL
