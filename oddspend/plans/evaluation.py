"""Jobs that evaluate judges against the hand-labelled vendors.

Every case labelled 0 or 1 is included, even if its vendor is duplicated, and 1 is the positive class. A metric is
null when its denominator is 0.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.metrics import (
    CONFUSION_MATRIX_CELLS,
    confusion_counts,
    is_labelled,
    metric,
    metric_fractions,
    outcome,
    total,
)
from oddspend.functions.replies import verdict
from oddspend.models.judges import (
    CURRENT_VERSION,
    Judge,
    LoggedJudge,
    judge_metadata_columns,
    successful_calls,
    latest_vendor_replies,
)
from oddspend.operators.judging import call_judge
from oddspend.operators.ordering import get_latest_by_key, mark_best
from oddspend.operators.scoring import score
from oddspend.operators.shards import salted_join
from oddspend.plans.learning import TEST_FROM, learn_vendor_judge
from oddspend.sources.dataset import open_input_table, load
from oddspend.sources.schemas import CALL_ORDER, require_columns
from oddspend.sources.scratch import checkpoint
from oddspend.sources.tables import open_output_table


def labelled_predictions(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    judge: Judge | None = None,
) -> DataFrame:
    """Return each labelled case with the judge's prediction and response, for error analysis.

    `outcome` is one of 'tp', 'fp', 'tn', 'fn', 'unlabelled' or 'unscored'.
    """
    cases = open_input_table(spark, data_dir, "labelled_vendors", source).read()
    require_columns(cases, "case_id bigint, ground_truth int", "the evaluation")
    return (
        call_judge(cases, judge or LoggedJudge(load(spark, data_dir, "judge_replies")))
        .withColumns(
            {
                "model_prediction": verdict("response"),
                "model_response": F.col("response"),
            }
        )
        .select(
            "case_id", "vendor", "ground_truth", "model_prediction", "model_response"
        )
        .withColumn("outcome", outcome("ground_truth", "model_prediction"))
    )


def evaluate_judge(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    version: str = CURRENT_VERSION,
    judge: Judge | None = None,
) -> DataFrame:
    """Evaluate a judge as a binary classifier, and append its name, version and metrics to a history table.

    Returns one row. Cases without a verdict are counted as `unscored` and excluded from the metrics.
    """
    judge = judge or LoggedJudge(load(spark, data_dir, "judge_replies"), version)
    metrics = _confusion_matrix(
        labelled_predictions(spark, data_dir, source, judge)
    ).withColumns(_metric_columns())
    metrics = checkpoint(metrics)
    history_table = open_output_table(spark, target, "metrics")
    history_table.append(
        metrics.withColumns(
            {**judge_metadata_columns(judge), "evaluated_at": F.current_timestamp()}
        )
    )
    return metrics


def compare_judge_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every version in judge_models on the labelled set, and mark the one with the best F1."""
    confusion_matrices = (
        _load_hosted_predictions(spark, data_dir)
        .join(_count_cases_by_vendor(spark, data_dir), "vendor")
        .groupBy("model_version")
        .agg(
            *confusion_counts(
                F.col("ground_truth"), F.col("prediction"), F.col("cases")
            )
        )
    )
    case_count = (
        load(spark, data_dir, "labelled_vendors")
        .agg(F.count_if(is_labelled()))
        .scalar()
    )
    version_metrics = (
        load(spark, data_dir, "judge_models")
        .join(confusion_matrices, "model_version", "left")
        .fillna(0, list(CONFUSION_MATRIX_CELLS))
        .select(
            "model_version",
            "model_name",
            (case_count - sum(map(F.col, CONFUSION_MATRIX_CELLS))).alias("unscored"),
            *CONFUSION_MATRIX_CELLS,
            metric("accuracy").alias("accuracy"),
            metric("f1").alias("f1_score"),
        )
    )
    return mark_best(version_metrics, "f1_score", F.asc("model_version"))


def evaluate_learned_judge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Evaluate a newly trained local judge and every hosted version on cases labelled at or after `test_from`.

    Each judge's metrics cover only the cases it scored. Since hosted versions leave different cases unscored, the
    best is chosen by `shared_f1`, computed on the `shared_cases` scored by all judges. Results are saved to `target`.
    """
    test_predictions = learn_vendor_judge(spark, data_dir, test_from=test_from).where(
        "role = 'test'"
    )
    cases = load(spark, data_dir, "labelled_vendors").join(test_predictions, "case_id")
    cases = cases.groupBy("vendor", "ground_truth", "model_prediction").agg(
        F.count("*").alias("cases")
    )

    versions = load(spark, data_dir, "judge_models").selectExpr(
        "'hosted' AS kind", "model_version"
    )
    hosted_predictions = checkpoint(_load_hosted_predictions(spark, data_dir)).dropna()
    hosted_predictions = salted_join(hosted_predictions, versions, ["model_version"])
    is_shared = F.zeroifnull("count") == versions.count()
    cases = checkpoint(
        cases.join(
            hosted_predictions.groupBy("vendor").count(), "vendor", "left"
        ).withColumn("shared", is_shared)
    )

    judge_keys = {"kind": F.lit("learned"), "model_version": F.lit("local")}
    learned_predictions = cases.withColumns(
        {**judge_keys, "prediction": F.col("model_prediction")}
    )
    label = F.col("ground_truth")
    prediction = F.col("prediction")
    weight = F.col("cases")
    shared_counts = F.struct(
        *confusion_counts(label, F.when(F.col("shared"), prediction), weight)
    ).alias("shared")
    predictions = cases.join(hosted_predictions, "vendor").unionByName(
        learned_predictions
    )
    confusion_matrices = predictions.groupBy(*judge_keys).agg(
        *confusion_counts(label, prediction, weight), shared_counts
    )

    case_count = F.lit(cases.agg(total("cases")).first()[0]).cast("bigint")
    shared_cells = [F.zeroifnull(f"shared.{cell}") for cell in CONFUSION_MATRIX_CELLS]
    judges = versions.union(
        spark.range(1, numPartitions=1).select(*judge_keys.values())
    )
    metrics = judges.join(confusion_matrices, list(judge_keys), "left").fillna(
        0, list(CONFUSION_MATRIX_CELLS)
    )
    metrics = metrics.select(
        *judge_keys,
        case_count.alias("case_count"),
        (case_count - sum(map(F.col, CONFUSION_MATRIX_CELLS))).alias("unscored"),
        *CONFUSION_MATRIX_CELLS,
        *(value.alias(name) for name, value in _metric_columns().items()),
        sum(shared_cells).alias("shared_cases"),
        F.try_divide(*metric_fractions(*shared_cells)["f1"]).alias("shared_f1"),
    )
    return open_output_table(spark, target, "metrics").replace(
        mark_best(metrics, "shared_f1", *map(F.asc, judge_keys))
    )


def evaluate_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the detector alone, the judge alone and both combined, to measure the second stage's contribution.

    Returns one row per method, over cases whose vendor has embedded lines. A missing verdict is treated as 0.
    """
    scored_lines = score(load(spark, data_dir, "embedded_orders"), keep=[])
    vendor_flags = scored_lines.select(
        F.col("vendor_name").alias("vendor"), "group_flagged"
    ).distinct()
    replies = latest_vendor_replies(load(spark, data_dir, "judge_replies"))
    verdicts = replies.select("vendor", verdict("response").alias("verdict"))

    detector_flag = F.col("group_flagged")
    judge_flag = F.col("verdict").eqNullSafe(1)
    method_counts = (
        F.struct(
            F.lit(method).alias("method"),
            *confusion_counts(F.col("ground_truth"), prediction, F.col("cases")),
        )
        for method, prediction in {
            "detector": detector_flag,
            "judge": judge_flag,
            "hybrid": detector_flag & judge_flag,
        }.items()
    )
    return (
        _count_cases_by_vendor(spark, data_dir)
        .join(vendor_flags, "vendor")
        .join(verdicts, "vendor", "left")
        .agg(F.array(*method_counts).alias("methods"))
        .select(F.inline("methods"))
        .withColumns(
            {"precision_score": metric("precision"), "recall_score": metric("recall")}
        )
    )


def judge_metric_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 2000
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the judge's metrics, to check the labelled set is large enough.

    The metrics depend only on the confusion matrix, so resampling the cases is equivalent to sampling its four
    counts from a multinomial distribution. The cases are therefore aggregated once and never replicated.
    """

    @F.arrow_udf(
        "array<struct<metric string, estimate double, lower_bound double, upper_bound double>>"
    )
    def compute_intervals(matrices: pa.Array) -> pa.Array:
        return pa.array(
            [
                _bootstrap_intervals(np.array(counts), resamples)
                for counts in matrices.to_pylist()
            ]
        )

    return (
        _confusion_matrix(labelled_predictions(spark, data_dir))
        .select(
            "example_count",
            F.inline(compute_intervals(F.array(*CONFUSION_MATRIX_CELLS))),
        )
        .select("metric", "example_count", "estimate", "lower_bound", "upper_bound")
    )


def _metric_columns() -> dict[str, Column]:
    return {"accuracy": metric("accuracy")} | {
        f"{name}_score": metric(name) for name in ("precision", "recall", "f1")
    }


def _load_hosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `prediction` from the latest successful call for each vendor and model version."""
    keys = ["vendor", "model_version"]
    calls = successful_calls(load(spark, data_dir, "judge_replies")).drop("request_id")
    return get_latest_by_key(calls, keys, CALL_ORDER).select(
        *keys, verdict("response").alias("prediction")
    )


def _bootstrap_intervals(counts: np.ndarray, resamples: int) -> list[dict]:
    samples = np.random.default_rng(0).multinomial(
        counts.sum(), counts / max(counts.sum(), 1), resamples
    )
    intervals = []
    for name, (numerator, denominator) in metric_fractions(*counts).items():
        estimate = lower = upper = None
        if denominator:
            sample_numerators, sample_denominators = metric_fractions(*samples.T)[name]
            values = (
                sample_numerators[sample_denominators > 0]
                / sample_denominators[sample_denominators > 0]
            )
            estimate = numerator / denominator
            lower, upper = np.quantile(values, [0.025, 0.975], method="inverted_cdf")
        intervals.append(
            {
                "metric": name,
                "estimate": estimate,
                "lower_bound": lower,
                "upper_bound": upper,
            }
        )
    return intervals


def _confusion_matrix(predictions: DataFrame) -> DataFrame:
    return predictions.where(is_labelled()).agg(
        F.count("model_prediction").alias("example_count"),
        F.count_if(F.isnull("model_prediction")).alias("unscored"),
        *confusion_counts(F.col("ground_truth"), F.col("model_prediction")),
    )


def _count_cases_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by vendor and label. Each vendor has at most two rows, which prevents skew in downstream joins."""
    cases = load(spark, data_dir, "labelled_vendors").where(is_labelled())
    return cases.groupBy("vendor", "ground_truth").agg(F.count("*").alias("cases"))
