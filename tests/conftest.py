import os
import random
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from orderlake.session import create_local_session
from orderlake.sources.lake import Lake, open_lake
from tests.comparing import Result
from tests.made_up import EdgeCaseGenerator, write_tables

# Make small datasets behave like large ones: rows stay spread across partitions, and every
# join shuffles. Results must not depend on the session time zone.
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_local_session(
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.log.level": "OFF",
            # Some tests drop shuffle output far more often than a real cluster would tolerate.
            "spark.stage.maxConsecutiveAttempts": "100",
        }
    )


@pytest.fixture
def scattered(spark) -> Iterator[None]:
    with configured(spark, MULTI_PARTITION_CONF):
        yield


@pytest.fixture
def losing_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output about once per second."""
    spark_env = spark._jsc.sc().env()
    rng = random.Random(0)
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(rng.expovariate(1)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def lake(spark, tmp_path) -> Iterator[Lake]:
    with open_lake(spark, str(tmp_path / "lake")) as temp_lake:
        yield temp_lake


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return paths to the supplied scale factors and the generated edge-case and empty datasets."""
    data_root = os.environ["TEST_DATA_DIR"]
    return {
        **{scale: f"{data_root}/{scale}" for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseGenerator().tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def start_query(spark, data_dirs) -> Iterator[Callable[[Callable, str], Future]]:
    """Submit a query on one of ``data_dirs``, caching the future so tests share a single run."""

    def run_query(query: Callable, dataset: str) -> Result:
        session = spark.newSession()
        session.conf.set("spark.sql.crossJoin.enabled", "false")
        with configured(session, MULTI_PARTITION_CONF if dataset == "odd" else {}):
            return Result.of(query(session, data_dirs[dataset]))

    pool = ThreadPoolExecutor(max_workers=5)
    yield cache(partial(pool.submit, run_query))
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def result_of(start_query) -> Callable[[Callable, str], Result]:
    return lambda query, dataset: start_query(query, dataset).result()
