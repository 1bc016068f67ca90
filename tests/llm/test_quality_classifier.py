import numpy as np
import pytest

from oddspend.llm.ordinal import SparseRows, fit_cumulative_logit
from oddspend.llm.quality_classifier import fit_quality_model, grade_documents
from tests.llm.corpus import (
    awkward,
    documents,
    prose,
    with_clashing_columns,
    drop_null_ids,
)

GRADES = [1, 2, 5]


def graded_text(number: int) -> str:
    """Return text for ``GRADES[number % 3]``: deliberately corrupted, containing a marker word, or clean, in that order."""
    text = prose(number, 40 + number % 50)
    return [text.replace(" ", "### "), text.replace(" ", " rubbish ", 3), text][
        number % 3
    ]


def make_ratings_df(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, "doc_id long, grade int"))


def test_cumulative_logit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -2.0, 0.0])
    thresholds = np.array([-2.0, -1.5, 1.0])
    features = rng.normal(size=(20_000, 3))
    levels = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    blocks = [
        SparseRows(
            np.arange(0, block.size + 1, 3),
            np.tile([0, 1, 2], len(block)),
            block.ravel(),
        )
        for block in np.split(features, [7000])
    ]
    fitted_weights, fitted_thresholds = fit_cumulative_logit(
        blocks, levels, 3, penalty=0.01
    )
    assert fitted_weights == pytest.approx(weights, abs=0.07)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.07)


def test_predicts_held_out_grades_and_handles_edge_cases(spark):
    rows = awkward(map(graded_text, range(900)))
    docs_df = documents(spark, rows)
    ratings = [(i, GRADES[i % 3]) for i in range(600)]
    edge_case_ratings = [(0, 1), (1, 5), (2, None), (None, 1), (900, 1), (-5, 9)]
    model = fit_quality_model(
        docs_df, make_ratings_df(spark, ratings + edge_case_ratings)
    )
    assert model.grades == GRADES and model.thresholds == sorted(model.thresholds)

    predictions = grade_documents(docs_df, model, min_grade=3).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(
        doc_id for doc_id, _ in drop_null_ids(rows)
    )
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in predictions
    )
    assert not any(
        row.selected
        for row in predictions
        if not (dict(rows)[row.doc_id] or "").split()
    )
    held_out = [
        (row, GRADES[row.doc_id % 3]) for row in predictions if 600 <= row.doc_id < 900
    ]
    assert np.mean([abs(row.expected_grade - grade) for row, grade in held_out]) < 0.5
    assert np.mean([row.selected == (grade == 5) for row, grade in held_out]) > 0.97
    assert grade_documents(docs_df.limit(0), model, min_grade=3).count() == 0


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (1, None, None, False)), ([(1, 4)], (1, 4.0, 1.0, True))],
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, ratings, expected):
    docs_df = documents(spark, [(1, "some words")])
    assert grade_documents(
        docs_df, fit_quality_model(docs_df, make_ratings_df(spark, ratings)), 3
    ).collect() == [expected]
