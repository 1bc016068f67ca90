"""Test reads and writes for both path-based and catalog tables."""

from contextlib import suppress
from datetime import datetime, timezone
from decimal import Decimal
from itertools import count, groupby
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from oddspend.sources.exports import Export
from oddspend.sources.files import HadoopFileSystem
from oddspend.sources.partitions import Partitioned
from oddspend.sources.schemas import SCHEMAS, SchemaError, require_columns
from oddspend.sources.scratch import checkpoint, new_scratch_path, get_checkpoint_dir
from oddspend.sources.tables import CatalogTable, qualify_table_name, open_table
from tests.compare import assert_rows_equal


@pytest.fixture(params=["folder", "catalog"])
def table(request, spark, tmp_path):
    location = str(tmp_path) if request.param == "folder" else "default"
    return open_table(spark, qualify_table_name(location, f"numbers_{uuid4().hex}"))


def ids(table) -> list[int]:
    return sorted(
        row.id for row in open_table(table.spark, table.name).read().collect()
    )


def test_replace_overwrites_rows_and_schema_when_reading_from_same_table(spark, table):
    assert not table.exists() and table.replaced_by() is None
    table.replace(spark.range(3), "first")
    table.replace(
        table.read().select((F.col("id") * 2).cast("string").alias("doubled")), "second"
    )
    reopened = open_table(spark, table.name)
    assert_rows_equal(reopened.read(), [{"doubled": text} for text in "024"])
    assert reopened.replaced_by() == "second"


def test_appends_accumulate_until_replace(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    assert ids(table) == [0, 1, 2]
    table.replace(spark.range(7, 8))
    assert ids(table) == [7]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        getattr(table, write)(failing_df)
    assert ids(table) == [0, 1]


def test_create_table_and_add_column_are_idempotent(spark, table):
    for size in (2, 5):
        table.read_or_create(lambda size=size: spark.range(size))
        table.add_column_if_absent("vector", "array<double>")
    saved_df = open_table(spark, table.name).read()
    assert saved_df.dtypes == [("id", "bigint"), ("vector", "array<double>")]
    assert_rows_equal(saved_df, [{"id": 0, "vector": None}, {"id": 1, "vector": None}])


def test_rejects_run_id_with_path_or_sql_characters(spark, table):
    with pytest.raises(ValueError, match="run id"):
        table.replace(spark.range(1), "../it's")


def test_path_table_replace_writes_plain_files_and_keeps_backups(spark, tmp_path):
    spark.range(2).write.orc(f"{tmp_path}/numbers")
    for _ in range(2):
        open_table(spark, f"{tmp_path}/numbers", "orc").replace(spark.range(9))
    assert spark.read.orc(f"{tmp_path}/numbers").count() == 9
    assert spark.read.orc(f"{tmp_path}/numbers.replaced/*").count() == 2 + 9


@pytest.mark.parametrize(
    "partitions", [None, [0, 1, 3]], ids=["whole", "some partitions"]
)
def test_replace_is_atomic_when_interrupted_at_any_rename(
    spark, table, monkeypatch, partitions
):
    target_class, method_name = (
        (HadoopFileSystem, "move") if "/" in table.name else (CatalogTable, "_rename")
    )
    original_rename = getattr(target_class, method_name)
    partitioned = Partitioned.by_range(table, "id", 10)
    outcomes = []
    old_ids = list(range(30))
    new_ids = [15, 35] if partitions is None else [15, *range(20, 30), 35]
    for renames_before_failure in count():
        allowed_renames = iter(range(renames_before_failure))

        def rename_or_fail(*args, allowed_renames=allowed_renames):
            if next(allowed_renames, None) is None:
                raise InterruptedError
            original_rename(*args)

        table.replace(
            spark.range(30).withColumn(partitioned.column, partitioned.value),
            partition_by=partitioned.column,
        )
        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(target_class, method_name, rename_or_fail)
            if partitions is None:
                table.replace(spark.range(15, 36, 20))
            else:
                partitioned.replace(partitions, spark.range(15, 36, 20))
            break
        outcomes.append(ids(table))
    assert ids(table) == new_ids and [outcome for outcome, _ in groupby(outcomes)] == [
        old_ids,
        new_ids,
    ]


def test_upserts_into_initially_empty_partitioned_table(spark, table):
    df = spark.range(6).withColumn("value", F.lit("old"))
    partitioned = Partitioned.by_hash(table, "id", 4)
    for updates_df in (
        df.limit(0),
        df,
        spark.range(4, 8).withColumn("value", F.lit("new")),
    ):
        partitioned.upsert(updates_df, ["id"])
    reopened = Partitioned.by_hash(open_table(spark, table.name), "id", 2)
    reopened.create_if_absent(lambda: df)
    assert sorted(reopened.read().collect()) == list(
        enumerate(["old"] * 4 + ["new"] * 4)
    )


def test_exports_round_trip_in_all_formats(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        '""',
        "\\",
        "\\N",
        "null",
        "two\nlines",
        "cr\r\nlf\r",
        "é😀",
        "07",
    ]
    timestamp = datetime(2025, 11, 2, 8, 30, 0, 123456, timezone.utc)
    rows = [
        (n, 1, text, text, text, Decimal("-999999999999.99"), None, timestamp)
        for n, text in enumerate(texts)
    ]
    lines_df = spark.createDataFrame(rows, SCHEMAS["purchase_orders"])
    for file_format in ("csv", "json", "orc"):
        for name, input_df in (("all", lines_df), ("none", lines_df.limit(0))):
            export = Export(f"{tmp_path}/{name}-{file_format}", file_format)
            export.write(input_df)
            assert sorted(export.read(spark).collect()) == [
                (*line, file_format) for line in input_df.collect()
            ]
        incomplete_export = Export(f"{tmp_path}/incomplete-{file_format}", file_format)
        incomplete_export.write(lines_df.drop("psg_description"))
        with pytest.raises(SchemaError, match="psg_description"):
            incomplete_export.read(spark)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert Path(new_scratch_path(spark, "anything")).is_relative_to(checkpoint_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_schema_validation_reports_all_mismatches(spark):
    df = spark.createDataFrame([], "VENDOR_NAME string, embedding_output array<float>")
    with pytest.raises(
        SchemaError,
        match=r"scoring: line_id \(bigint\) is missing; embedding_output is array<float>",
    ):
        require_columns(
            df,
            "vendor_name string, line_id bigint, embedding_output array<double>",
            "scoring",
        )
