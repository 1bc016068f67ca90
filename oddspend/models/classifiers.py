"""Logistic regression classifiers trained on human labels: one for product lists and one for individual lines."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.replies import serialise_reply
from oddspend.functions.text import distinct_words
from oddspend.functions.vectors import DIMENSIONS
from oddspend.sources.schemas import VECTOR_COLUMN
from oddspend.sources.scratch import checkpoint

WORD_FEATURES = 1 << 16

# L2 regularisation strength, relative to the loss summed over all examples.
_L2_PENALTY = 0.3

_TOLERANCE = 1e-5
_NO_LIMIT = 2**31 - 1


@dataclass
class LearnedJudge:
    """A judge backed by a bag-of-words classifier. Returns a verdict but does not flag individual products."""

    model: LogisticRegressionModel
    version: str
    name: str = "learned-words"

    @classmethod
    def train(
        cls, labelled_lists: DataFrame, version: str, num_features: int = WORD_FEATURES
    ) -> "LearnedJudge":
        """Train on rows with `products` and `ground_truth` columns.

        Words are hashed into `num_features` buckets. Use several times the vocabulary size to limit hash collisions.
        """
        return cls(
            _fit_logistic_regression(
                _with_word_features(labelled_lists, num_features), num_features
            ),
            version,
        )

    @classmethod
    def load(cls, directory: str, version: str) -> "LearnedJudge":
        return cls(LogisticRegressionModel.load(f"{directory}/{version}"), version)

    def save(self, directory: str) -> None:
        """Save the model to `<directory>/<version>`, which must not already exist."""
        self.model.save(f"{directory}/{self.version}")

    def score(self, product_lists: DataFrame) -> DataFrame:
        """Add `score` (the probability that the list contains an improper purchase) and `model_prediction`."""
        return _select_predictions(
            self.model.transform(
                _with_word_features(product_lists, self.model.numFeatures)
            ),
            product_lists.columns,
        )

    def answer(self, product_lists: DataFrame) -> DataFrame:
        reason = F.format_string(
            "The words on this list give it a score of %.3f.", "score"
        )
        response = serialise_reply(
            F.array().cast("array<string>"), F.col("model_prediction"), reason
        )
        null_error = F.lit(None).cast("string")
        return self.score(product_lists).select(
            *product_lists.columns,
            response.alias("response"),
            null_error.alias("error"),
        )


@dataclass
class LineClassifier:
    """Detects improper purchases from their embeddings alone, so no vendor history is required."""

    model: LogisticRegressionModel

    @classmethod
    def train(cls, lines: DataFrame, dimensions: int = DIMENSIONS) -> "LineClassifier":
        """Train on lines with a valid embedding and a `ground_truth` label."""
        return cls(_fit_logistic_regression(_with_vector_features(lines), dimensions))

    @classmethod
    def load(cls, directory: str) -> "LineClassifier":
        return cls(LogisticRegressionModel.load(directory))

    def save(self, directory: str) -> None:
        """Save the model to `directory`, which must not already exist."""
        self.model.save(directory)

    def score(self, lines: DataFrame) -> DataFrame:
        """Add `score` and `model_prediction` to lines with a valid embedding."""
        return _select_predictions(
            self.model.transform(_with_vector_features(lines)), lines.columns
        )


def _with_word_features(product_lists: DataFrame, num_features: int) -> DataFrame:
    tokenized = product_lists.withColumn(
        "words", distinct_words(F.concat_ws(" ", "products"))
    )
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features
    ).transform(tokenized)


def _with_vector_features(lines: DataFrame) -> DataFrame:
    return lines.withColumn("features", array_to_vector(VECTOR_COLUMN))


def _fit_logistic_regression(
    training_data: DataFrame, num_features: int
) -> LogisticRegressionModel:
    """Fit an L2-regularised logistic regression to convergence.

    One zero-vector example is added per class, in case a class is missing from the training data.
    """
    examples = checkpoint(training_data.select("features", "ground_truth"))
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), num_features))
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).select(
        zero_vector, F.col("id").cast("int")
    )
    reg_param = _L2_PENALTY / (examples.count() + 2)
    estimator = LogisticRegression(
        labelCol="ground_truth",
        regParam=reg_param,
        standardization=False,
        maxIter=_NO_LIMIT,
        tol=_TOLERANCE,
    )
    return estimator.fit(examples.union(dummy_examples))


def _select_predictions(predictions: DataFrame, columns: list[str]) -> DataFrame:
    scored = predictions.select(
        *columns, F.nanvl(vector_to_array("probability")[1], F.lit(0.5)).alias("score")
    )
    return scored.withColumn("model_prediction", (F.col("score") >= 0.5).cast("int"))
