WITH counted AS (
    SELECT model_version, model_name,
           count(*) FILTER (ground_truth = 1 AND is_outlier = 1) AS tp,
           count(*) FILTER (ground_truth = 0 AND is_outlier = 1) AS fp,
           count(*) FILTER (ground_truth = 0 AND is_outlier = 0) AS tn,
           count(*) FILTER (ground_truth = 1 AND is_outlier = 0) AS fn,
           (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
    FROM judge_models
    LEFT JOIN ${vendor_replies} USING (model_version)
    LEFT JOIN labelled_vendors USING (vendor)
    GROUP BY model_version, model_name
)
SELECT model_version, model_name,
       (SELECT count(*) FROM labelled_vendors WHERE ground_truth IN (0, 1)) - tp - fp - tn - fn AS unscored,
       tp, fp, tn, fn, accuracy, f1_score,
       f1_score IS NOT NULL AND row_number() OVER (ORDER BY f1_score DESC NULLS LAST, model_version) = 1 AS is_best
FROM counted
