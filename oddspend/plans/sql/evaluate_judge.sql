SELECT tp + fp + tn + fn AS example_count, unscored, tp, fp, tn, fn,
       (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS precision_score,
       tp / nullif(tp + fn, 0) AS recall_score,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
FROM (
    PIVOT (SELECT outcome FROM ${case_outcomes})
    ON outcome IN ('unscored', 'tp', 'fp', 'tn', 'fn') USING count(*)
)
