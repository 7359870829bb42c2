import os
import shutil
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pagetide.ml.forest import Forest
from pagetide.queries.registry import all_queries
from pagetide.runtime.folders import Folder
from pagetide.runtime.session import build_session
from pagetide.schemas import TABLES
from tests import awkward
from tests.helpers import collect_rows, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(root / "checkpoints"),
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        # A half-hour UTC offset and daylight saving time expose any dependence on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.TABLES.items():
        write_table(
            folder / f"{name}.parquet" / "first.parquet", rows[::2], TABLES[name]
        )
        write_table(
            folder / f"{name}.parquet" / "second.parquet", rows[1::2], TABLES[name]
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        write_table(folder / f"{name}.parquet", [], schema)
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def get_required_query_runs(item: pytest.Item) -> list[tuple[str, str]]:
    """Return the (query name, dataset) pairs required by a test's ``queries`` markers."""
    return [
        (name, mark.kwargs.get("data") or item.callspec.params["data_dir"])
        for mark in item.iter_markers("queries")
        for name in mark.args
    ]


@pytest.fixture(scope="session")
def fit_once(tmp_path_factory):
    """Cache ``Forest.fit`` so calls with the same rows and settings get copies of one model."""
    original_fit = Forest.fit
    model_dirs = {}
    locks = {}

    def cached_fit(rows, features, settings, folder):
        cache_key = settings, *sorted(
            collect_rows(rows.select(*features, "label", "weight"))
        )
        with locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in model_dirs:
                model_dir = tmp_path_factory.mktemp("forest")
                original_fit(rows, features, settings, Folder(folder.spark, model_dir))
                model_dirs[cache_key] = model_dir
        shutil.copytree(model_dirs[cache_key], folder.path, dirs_exist_ok=True)
        return Forest(folder)

    return cached_fit


@pytest.fixture(scope="session")
def finished_runs(request, spark, fit_once):
    """Run each query the selected tests need once, concurrently since small jobs mostly wait."""

    def run_query(name: str, data_dir: str):
        return all_queries()[name](spark, data_dir).toArrow()

    required_runs = dict.fromkeys(
        run for item in request.session.items for run in get_required_query_runs(item)
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(Forest, "fit", fit_once)
        return {
            (name, dataset): pool.submit(
                run_query, name, request.getfixturevalue(f"{dataset}_dir")
            )
            for name, dataset in required_runs
        }


@pytest.fixture
def results(request, finished_runs):
    """Return the results of the test's marked queries as Arrow tables, keyed by query name."""
    return {
        name: finished_runs[name, dataset].result()
        for name, dataset in get_required_query_runs(request.node)
    }


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.set(config_key, original_threshold)
