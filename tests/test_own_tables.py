"""Test user-supplied tables with custom column names and vector dimensions."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from oddspend.models.embedders import HashingEmbedder
from oddspend.operators.detector import Detector
from oddspend.operators.embedding import fill_missing_vectors
from oddspend.operators.scoring import score
from oddspend.plans import scoring
from oddspend.sources.schemas import SchemaError
from oddspend.sources.widths import find_most_common_width
from tests.brute_force import PcaFit

VECTORS = np.random.default_rng(0).normal(size=(40, 1024))
CLASHING_COLUMNS = [
    "status",
    "threshold",
    "state",
    "is_anomaly",
    "coordinates",
    "is_outlier",
]


@pytest.fixture
def entries(spark):
    columns = {
        "line_id": list(range(42)),
        "supplier": ["A"] * 40 + ["B", "A"],
        "item": [f"item {i}" for i in range(42)],
        "features": [*VECTORS.tolist(), [1.0] * 1024, [1.0] * 63],
    }
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CLASHING_COLUMNS, ["mine"] * 42))
    )


def test_rescoring_replaces_only_score_columns(entries):
    detector = Detector("supplier", "features", 1024)
    scored = score(entries, detector).checkpoint()
    assert score(scored, detector).columns == scored.columns


def test_dimension_mismatch_raises_schema_error(spark, entries, tmp_path):
    entries.write.parquet(f"{tmp_path}/entries")
    with pytest.raises(SchemaError, match="dimensions=1024"):
        scoring.score_orders(
            spark,
            "",
            f"{tmp_path}/entries",
            group="supplier",
            vector="features",
            product="item",
        )


def test_most_common_width_ignores_invalid_vectors(spark):
    vectors = [
        [1.0],
        [1.0, 2.0],
        *[[]] * 3,
        *[None] * 3,
        *[[1.0, None, 3.0]] * 3,
        *[[float("nan")] * 4] * 3,
    ]
    assert find_most_common_width(
        spark.createDataFrame([(vector,) for vector in vectors], "v array<double>"), "v"
    ) == (2, 1)


def test_fill_missing_vectors_preserves_existing_state_column(entries):
    renames = {
        "supplier": "vendor_name",
        "item": "psg_description",
        "features": "embedding_output",
    }
    filled = fill_missing_vectors(
        entries.withColumnsRenamed(renames), HashingEmbedder(1024)
    )
    assert set(filled.select("state", "embedding_state").collect()) == {
        ("mine", "kept"),
        ("mine", "filled"),
    }
