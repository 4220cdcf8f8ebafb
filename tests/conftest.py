import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="seqstats-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("seqstats-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def lines_df(spark, lines, file="f.txt"):
    """A line table (file, offset, line) built from Python strings."""
    rows = [(file, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, offset bigint, line string")


def data_dir(name):
    return os.path.join(DATA_DIR, name)
