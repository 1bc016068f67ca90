SELECT requests.request_id, requests.vendor, call_id IS NULL AS overdue, call_id,
       (epoch_us(called_at) - epoch_us(submitted_at)) // 1000000 AS wait_seconds
FROM judge_requests requests
LEFT JOIN judge_replies replies
       ON replies.request_id = requests.request_id AND model_version = '1' AND error IS NULL
      AND epoch_us(called_at) - epoch_us(submitted_at) BETWEEN 0 AND 900000000
QUALIFY row_number() OVER (PARTITION BY requests.request_id ORDER BY called_at, call_id) = 1
