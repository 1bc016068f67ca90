"""Test that every job runs on empty tables and returns the schema that downstream consumers rely on."""

from pathlib import Path

import pytest

from oddspend.jobs import discover_jobs

RESULT_COLUMNS_TEXT = (
    Path(__file__).with_name("result_columns.txt").read_text(encoding="utf-8")
)
EXPECTED_COLUMNS = dict(line.split(": ") for line in RESULT_COLUMNS_TEXT.splitlines())


def test_every_offline_job_has_expected_schema():
    assert EXPECTED_COLUMNS.keys() == discover_jobs().keys() - {
        "detect_anomalies_live_models"
    }


@pytest.mark.parametrize("job", EXPECTED_COLUMNS)
def test_output_schema(spark, dataset, job):
    result = discover_jobs()[job](spark, dataset("empty").folder)
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes)
        == EXPECTED_COLUMNS[job]
    )
    assert len(result.collect()) <= 10
