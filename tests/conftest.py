import os
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase
from hypothesis import settings as hypothesis_settings
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from platewise import settings
from platewise.plans.catalog import QUERIES
from platewise.session import start_session
from tests import made_up
from tests.comparing import physical_plan

hypothesis_settings.register_profile(
    "spark",
    max_examples=4,
    phases=[Phase.explicit, Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")

# Whole-stage codegen costs more than it saves on small inputs.
SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.codegen.wholeStage": False,
}

# Low thresholds make small inputs exercise the code paths used for billions of rows on a cluster.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    settings.HOT_KEY_ROWS.name: 5,
    settings.FAN_OUT_ROWS.name: 2,
    settings.TILE_VECTORS.name: 40,
    settings.CANDIDATE_BLOCK.name: 4,
    settings.SHARD_BYTES.name: 20_000,
    settings.CHUNK_BYTES.name: 40,
    settings.SEGMENT_POSITIONS.name: 16,
    settings.INLINE_WORDS.name: 1,
    settings.INLINE_KEYS.name: 1,
}


def derive_session(spark: SparkSession, options: dict) -> SparkSession:
    session = spark.newSession()
    for name, value in options.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def base_session(tmp_path_factory) -> SparkSession:
    session = start_session(
        "platewise tests",
        {
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def spark(base_session) -> SparkSession:
    return derive_session(base_session, SMALL_DATA_SETTINGS)


@pytest.fixture
def huge(base_session) -> SparkSession:
    return derive_session(
        base_session,
        SMALL_DATA_SETTINGS
        | LARGE_DATA_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    )


@pytest.fixture(params=["spark", "huge"])
def either(request) -> SparkSession:
    return request.getfixturevalue(request.param)


class CachedQueryRunner:
    """Runs queries concurrently and caches the results, so each query runs at most once per dataset."""

    def __init__(
        self, spark: SparkSession, folders: dict[str, str], pool: ThreadPoolExecutor
    ):
        self.folders = folders
        self._spark = spark
        self._empty_session = derive_session(spark, SMALL_DATA_SETTINGS)
        self._pool = pool
        self._started: dict[tuple[str, str], Future] = {}
        self._written_plans: dict[SparkSession, list[str]] = {}

    def noting_writer(self, df: DataFrame) -> DataFrameWriter:
        """Replacement for ``DataFrame.write`` that records the physical plans of a query's intermediate writes."""
        if df.sparkSession in self._written_plans:
            self._written_plans[df.sparkSession].append(physical_plan(df))
        return DataFrameWriter(df)

    def _run(self, dataset: str, query_name: str) -> tuple[pa.Table, str]:
        session = self._spark if dataset == "sample" else self._empty_session
        written_plans = []
        if dataset == "odd":
            session = derive_session(
                self._spark,
                SMALL_DATA_SETTINGS
                | LARGE_DATA_SETTINGS
                | {"spark.sql.session.timeZone": "America/Los_Angeles"},
            )
            self._written_plans[session] = written_plans
        df = QUERIES[query_name](session, self.folders[dataset])
        return df.toArrow(), "".join([*written_plans, physical_plan(df)])

    def start(self, dataset: str, query_name: str) -> Future:
        if (dataset, query_name) not in self._started:
            self._started[dataset, query_name] = self._pool.submit(
                self._run, dataset, query_name
            )
        return self._started[dataset, query_name]

    def result(self, dataset: str, query_name: str) -> pa.Table:
        return self.start(dataset, query_name).result()[0]

    def plans(self, dataset: str, query_name: str) -> str:
        return self.start(dataset, query_name).result()[1]


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def runs(base_session, odd_folder, tmp_path_factory):
    folders = {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": odd_folder,
        "empty": made_up.write_tables(tmp_path_factory.mktemp("empty")),
    }
    pool = ThreadPoolExecutor(5)
    runner = CachedQueryRunner(base_session, folders, pool)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            type(base_session.range(0)), "write", property(runner.noting_writer)
        )
        yield runner
        pool.shutdown(cancel_futures=True)


def _get_run_key(item: pytest.Item) -> tuple[str, str] | None:
    parameters = item.callspec.params if hasattr(item, "callspec") else {}
    return (
        (parameters["tables"], parameters["name"])
        if {"tables", "name"} <= parameters.keys()
        else None
    )


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=lambda item: _get_run_key(item) is not None)


@pytest.fixture(scope="session", autouse=True)
def head_start(request) -> None:
    """Start the queries for the end-to-end tests in the background. Those tests are ordered last."""
    for run_key in filter(None, map(_get_run_key, request.session.items)):
        request.getfixturevalue("runs").start(*run_key)
