import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tracklift-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("tracklift-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "America/Los_Angeles")
               .config("spark.tracklift.outputDir", scratch + "/out")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tracklift-case-")


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the landed tables at each scale (sf0.001, sf0.01, sf0.1)."""
    return os.environ["TEST_DATA_DIR"]


# Test URL templates: short, distinct and easy to read in expected values.
@pytest.fixture(scope="session")
def settings():
    from tracklift.config import Links, Settings

    return Settings(links=Links(bug="B:{id}", svn="S:/{id}", git="G:/{id}", review="R:/{id}",
                                attachment="A:{id}"))


def one_column(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")
