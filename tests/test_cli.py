"""Tests for the command-line interface."""

import pytest

from oddspend.cli import parse_job_options, main
from oddspend.jobs import discover_jobs
from oddspend.plans import judging, thresholds


def test_jobs_command_lists_and_describes_jobs(capsys):
    main(["jobs"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.splitlines())
    main(["jobs", "score_orders"])
    assert "--set percentile=99.0" in capsys.readouterr().out


def test_option_types_are_inferred_from_defaults():
    assert parse_job_options(
        thresholds.threshold_sweep, {"per_milles": "[900, 990]"}
    ) == {"per_milles": [900, 990]}
    assert parse_job_options(judging.judge_flagged_vendors, {"version": "2"}) == {
        "version": "2"
    }
    with pytest.raises(ValueError, match="no option judge"):
        parse_job_options(judging.judge_flagged_vendors, {"judge": "any"})


def test_saves_and_shows_job_result(spark, dataset, configure, tmp_path, capsys):
    configure({"spark.sql.session.timeZone": "UTC"})
    folder = dataset("awkward").folder
    table_path = f"{tmp_path}/top"
    main(["run", "most_named_outliers", folder, "--set", "top=2", "--save", table_path])
    capsys.readouterr()
    main(["show", table_path, "--rows", "1"])
    stdout = capsys.readouterr().out
    assert "item_rank" in stdout and "2 rows, 3 columns" in stdout
