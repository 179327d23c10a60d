import pytest
from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from logkiln.operators.ordered import MIN_SLICE_ROWS_SETTING
from tests import crowded_store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session with a non-UTC time zone and a slice threshold low enough to split small groups."""
    settings = {
        "spark.master": "local[*]",
        "spark.app.name": "logkiln tests",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        MIN_SLICE_ROWS_SETTING: "64",
    }
    sc = SparkContext.getOrCreate(SparkConf().setAll(settings.items()))
    sc.setLogLevel("ERROR")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session = SparkSession.builder.getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(tmp_path_factory):
    """Return the path to a small log store with many ties, hot keys and malformed lines."""
    folder = tmp_path_factory.mktemp("crowded")
    crowded_store.write(folder, crowded_store.tables())
    return str(folder)


@pytest.fixture
def destination(tmp_path):
    """Return an output path containing characters that are special in glob patterns and URIs."""
    return str(tmp_path / "out [1] 50%")
