import functools
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from turnout.plans import live_scoring, online_learning

LEARNING_PLANS = (
    online_learning.online_train_predict,
    online_learning.online_predict_then_train,
    online_learning.online_scaled_restart,
    online_learning.online_record_predictions,
    online_learning.online_warm_start,
    live_scoring.shared_log_consumers,
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to expose results that depend on the time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class _Datasets(dict):
    def __missing__(self, name: str):
        pytest.skip("TEST_DATA_DIR does not name the recorded tables")


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Map names to table directories for the recorded dataset and the small synthetic ones."""
    data_dirs = _Datasets()
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["recorded"] = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for name, build in made_up.DATASETS.items():
        data_dirs[name] = made_up.write_dataset(tmp_path_factory.mktemp(name), build())
    return data_dirs


@pytest.fixture(params=["recorded", *made_up.DATASETS])
def data_dir(request, datasets) -> str:
    return datasets[request.param]


@pytest.fixture(scope="session")
def run_plan(spark):
    """Return a plan runner. Learning plans mostly wait on short jobs, so they run concurrently."""

    @functools.cache
    def train_all(data_dir: str) -> dict:
        with ThreadPoolExecutor(len(LEARNING_PLANS)) as pool:
            return {plan: pool.submit(plan, spark, data_dir) for plan in LEARNING_PLANS}

    def run(plan, data_dir: str):
        return (
            train_all(data_dir)[plan].result()
            if plan in LEARNING_PLANS
            else plan(spark, data_dir)
        )

    return run


@pytest.fixture
def folder(tmp_path):
    """Return a function that builds a path under the test's temporary directory."""
    return lambda name: str(tmp_path / name)
