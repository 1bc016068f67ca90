"""Streaming jobs come out the same however their rows arrive and wherever they are stopped."""

import random
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from oddspend.plans import corrections
from oddspend.session import MAX_STREAM_BATCH_BYTES
from oddspend.sources.dataset import load
from oddspend.sources.partitions import Partitioned
from oddspend.sources.schemas import SCHEMAS
from oddspend.sources.tables import open_table
from oddspend.streaming import orders, replies, runner
from tests import awkward
from tests.brute_force import usable
from tests.compare import assert_rows_equal, run_statement

STREAMED_TABLES = {
    orders.stream_embed_orders: ["purchase_orders"],
    orders.stream_anomaly_alerts: ["purchase_orders"],
    orders.stream_vendor_scalers: ["embedded_orders"],
    orders.stream_new_products: ["purchase_orders"],
    replies.stream_latest_verdicts: ["judge_replies"],
    replies.stream_judge_health: ["judge_replies"],
    replies.stream_overdue_requests: ["judge_requests", "judge_replies"],
}


def expected_rows(job, data) -> list[dict]:
    if job is orders.stream_anomaly_alerts:
        return [line for line in data.new_order_scores if line["is_anomaly"]]
    return run_statement(job.__name__, data.folder).to_pylist()


def test_stream_anomaly_alerts(spark, data):
    job = orders.stream_anomaly_alerts
    assert_rows_equal(job(spark, data.folder), expected_rows(job, data))


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_shuffled_arrivals_and_a_crash_change_nothing(
    spark, dataset, configure, monkeypatch, tmp_path, job
):
    data = dataset("awkward")
    folder = tmp_path / "data"
    output = f"{tmp_path}/output"
    for name in SCHEMAS.keys() - STREAMED_TABLES[job]:
        awkward.write_table(folder / f"{name}.parquet", name, getattr(data, name))

    def deliver(part: int) -> None:
        for name in STREAMED_TABLES[job]:
            rows = random.Random(1).sample(
                getattr(data, name), len(getattr(data, name))
            )
            awkward.write_table(
                folder / f"{name}.parquet" / f"{part}.parquet", name, rows[part::3]
            )

    def run_until_crash(stream, rows, handle, target, run=runner.Stream.run):
        batch_numbers = count()

        def save_then_crash(batch):
            handle(batch)
            if next(batch_numbers) == 1:
                raise RuntimeError("stopped before the batch was committed")

        run(stream, rows, save_then_crash, target)

    configure({MAX_STREAM_BATCH_BYTES: 1})
    deliver(0)
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(runner.Stream, "run", run_until_crash)
        job(spark, str(folder), output)
    deliver(2)
    for _ in range(2):
        assert_rows_equal(job(spark, str(folder), output), expected_rows(job, data))


def test_a_table_that_the_library_appends_to_can_be_an_input(spark, dataset, tmp_path):
    data = dataset("awkward")
    job = orders.stream_vendor_scalers
    lines = load(spark, data.folder, "embedded_orders")
    for part in ("line_id < 300", "line_id >= 300"):
        open_table(spark, f"{tmp_path}/embedded_orders.parquet").append(
            lines.where(part)
        )
        scalers = job(spark, str(tmp_path), f"{tmp_path}/output")
    assert_rows_equal(scalers, expected_rows(job, data))
    assert_rows_equal(
        load(spark, str(tmp_path), "embedded_orders"), data.embedded_orders
    )


def test_a_merged_table_streams_each_line_once_and_a_later_merge_is_refused(
    spark, dataset, tmp_path
):
    source = dataset("awkward").folder
    table = f"{tmp_path}/embedded_orders.parquet"
    output = f"{tmp_path}/output"
    merged = corrections.merge_order_changes(spark, source, table).collect()
    scalers = orders.stream_vendor_scalers(spark, str(tmp_path), output).collect()
    counted = [
        line
        for line in merged
        if line.vendor_name is not None and usable(line.embedding_output)
    ]
    assert sum(scaler.line_count for scaler in scalers) == len(counted)
    assert spark.read.format("statestore").load(
        f"{output}/scalers_progress"
    ).count() == len(scalers)

    corrections.merge_order_changes(spark, source, table)
    with pytest.raises(RuntimeError, match="was replaced"):
        orders.stream_vendor_scalers(spark, str(tmp_path), output)


def test_an_old_repeat_is_looked_up_in_its_own_day_only(spark, tmp_path, capsys):
    lines = spark.range(6).selectExpr(
        "id AS line_id", "timestamp_seconds(id * 86400) AS loaded_at"
    )
    table = Partitioned.by_day(open_table(spark, f"{tmp_path}/lines"), "loaded_at")
    table.append(lines.where("line_id < 5"))
    for file in tmp_path.glob("lines/*=1970-01-0[2-5]/*.parquet"):
        file.write_text("deliberately corrupted, so that reading this day fails")

    batch = lines.where("line_id IN (0, 5)")
    assert [
        line.line_id
        for line in runner.filter_new_rows(batch, table, "line_id").collect()
    ] == [5]
    looked_up = table.read(table.partitions_of(batch))
    assert len(looked_up.inputFiles()) == 1
    looked_up.explain("formatted")
    assert "PartitionFilters: [loaded_at_day" in capsys.readouterr().out
