SELECT case_id, cases.vendor, ground_truth, is_outlier AS model_prediction, response AS model_response,
       CASE WHEN ground_truth IS NULL OR ground_truth NOT IN (0, 1) THEN 'unlabelled'
            WHEN is_outlier IS NULL THEN 'unscored'
            ELSE if(is_outlier = ground_truth, 't', 'f') || if(is_outlier = 1, 'p', 'n') END AS outcome
FROM labelled_vendors cases
LEFT JOIN ${vendor_replies} replies ON replies.vendor = cases.vendor AND model_version = '1'
