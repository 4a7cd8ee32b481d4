import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[*]").appName("riskframe-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.riskframe.root", scratch + "/work")
               .getOrCreate())
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def raw_incidents(spark):
    from riskframe.sources.schemas import RAW_INCIDENTS
    return lambda rows: spark.createDataFrame(rows, RAW_INCIDENTS)


@pytest.fixture
def raw_checks(spark):
    from riskframe.sources.schemas import RAW_COMPLIANCE_CHECKS
    return lambda rows: spark.createDataFrame(rows, RAW_COMPLIANCE_CHECKS)


@pytest.fixture
def raw_runs(spark):
    from riskframe.sources.schemas import RAW_PIPELINE_RUNS
    return lambda rows: spark.createDataFrame(rows, RAW_PIPELINE_RUNS)
