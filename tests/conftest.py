import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clipmood.inputs import Inputs
from clipmood.operators.lookup import MAX_BROADCAST_WORDS_SETTING
from clipmood.sources.scratch import checkpoint, get_shared_folder
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # The 2 in the master URL (maxFailures) lets a failed task be retried, as on a cluster.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        # As on a cluster, workers must not import the package from their working directory.
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def new_scratch_files(spark):
    """Return a function that lists the files the test has left in the shared folder so far."""

    def list_files() -> set[Path]:
        folder = Path(get_shared_folder(spark).removeprefix("file:"))
        return {path for path in folder.rglob("*") if path.is_file()}

    # The first checkpoint of a session moves the shared folder to a dedicated subfolder.
    checkpoint(spark.range(1))
    initial_files = list_files()
    return lambda: list_files() - initial_files


@pytest.fixture
def shuffled(spark):
    """Return a function that reports the shuffle bytes written by the test so far."""

    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    initial_bytes = get_shuffle_write_bytes()
    return lambda: get_shuffle_write_bytes() - initial_bytes


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("made-up")
    made_up.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def inputs(spark, made_up_dir) -> Inputs:
    return Inputs(spark, made_up_dir)


@pytest.fixture(scope="session")
def cleaner(inputs):
    return inputs.cleaner()


@pytest.fixture(scope="session")
def scorer(inputs):
    return inputs.scorer(None)


@pytest.fixture(scope="session")
def joining_inputs(spark, made_up_dir) -> Inputs:
    """Return the synthetic inputs in a session where lookup tables exceed the broadcast limit."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_WORDS_SETTING, "3")
    return Inputs(session, made_up_dir)


@pytest.fixture(scope="session", params=["inputs", "joining_inputs"])
def either_inputs(request) -> Inputs:
    return request.getfixturevalue(request.param)
