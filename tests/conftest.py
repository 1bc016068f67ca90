import os
from contextlib import suppress
from functools import cache
from pathlib import Path

import pytest

from oddspend.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, build_session
from oddspend.sources.scratch import get_checkpoint_dir
from tests import awkward
from tests.brute_force import InMemoryDataset

# Limits low enough for small tables to exercise the code paths meant for very large ones.
LIMIT_PROFILES = {
    "": {},
    "sharded": {MAX_GROUP_ROWS: 40},
    "unbroadcast": {
        MAX_GROUP_ROWS: 40,
        MAX_BROADCAST_BYTES: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    },
}

# Only some vendors exceed this profile's group size limit, so one run covers both code paths.
DEFAULT_DATA = "awkward:sharded"


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "also_on(*data): further data that a job test runs on by default"
    )


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        help="comma-separated data for the job tests: 'awkward', 'empty' or a folder of TEST_DATA_DIR, "
        f"each optionally followed by ':sharded' or ':unbroadcast' (default: {DEFAULT_DATA})",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        extra_data = [
            name
            for mark in metafunc.definition.iter_markers("also_on")
            for name in mark.args
        ]
        option = metafunc.config.getoption("--data", None)
        metafunc.parametrize(
            "data",
            option.split(",") if option else [DEFAULT_DATA, *extra_data],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession tuned for tiny jobs. A time zone far from UTC and small Arrow batches help expose bugs."""
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn384m -XX:TieredStopAtLevel=1 "
            "-XX:ReservedCodeCacheSize=256m",
            "spark.buffer.pageSize": "1m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dataset(spark, tmp_path_factory):
    """Return a function that loads and caches a dataset by name."""

    @cache
    def load_dataset(name: str) -> InMemoryDataset:
        if name in ("awkward", "empty"):
            tables = awkward.build_tables() if name == "awkward" else {}
            return InMemoryDataset(
                awkward.write_tables(tmp_path_factory.mktemp(name), tables)
            )
        return InMemoryDataset(str(Path(os.environ["TEST_DATA_DIR"], name)))

    return load_dataset


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def working_bytes(spark):
    """Return a function that sums the sizes of the shuffle files and scratch tables created during this test."""
    roots = [
        get_checkpoint_dir(spark),
        *spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString(),
    ]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            Path(dirpath, name)
            for root in roots
            for dirpath, _, names in os.walk(root)
            for name in names
        ):
            if path.suffix in (".data", ".parquet"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_file_sizes()
    return lambda: sum(
        size for path, size in get_file_sizes().items() if path not in existing_files
    )


@pytest.fixture(params=LIMIT_PROFILES, ids=lambda name: name or "whole")
def any_limits(request, configure):
    """Run a test once per limit profile to cover each strategy for handling large groups."""
    configure(LIMIT_PROFILES[request.param])


@pytest.fixture
def data(request, dataset, configure) -> InMemoryDataset:
    name, _, profile = request.param.partition(":")
    configure(LIMIT_PROFILES[profile])
    return dataset(name)
