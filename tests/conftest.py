import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from fitloom.session import build_session
from fitloom.sources.tables import small_table
from fitloom.sources.workspace import Workspace

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the job tests on this subfolder of TEST_DATA_DIR instead of their usual one",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = TEST_SETTINGS | {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))
    }
    session = build_session("fitloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would hide partition boundary bugs on small test data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: small_table(spark, rows, schema)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a multi-partition DataFrame from named columns, with a zero-based ``row_id``."""

    def build_df(matrix=None, **columns):
        data = (
            {}
            if matrix is None
            else {f"x{i}": column for i, column in enumerate(np.asarray(matrix).T)}
        )
        data |= columns
        return spark.createDataFrame(
            pa.table({"row_id": np.arange(len(next(iter(data.values())))), **data})
        )

    return build_df


@pytest.fixture(scope="module")
def data_dir(request):
    """Return the test data directory named by ``--tables``, defaulting to the module's ``TABLES``."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"],
        request.config.getoption("--tables", None) or request.module.TABLES,
    )


@pytest.fixture(scope="module")
def job_results(request, spark, data_dir):
    """Map the module's selected ``job`` parameters to futures, running the jobs concurrently to speed up tests."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    jobs = dict.fromkeys(params["job"] for params in test_params if "job" in params)
    yield {
        job: pool.submit(lambda job=job: job(spark, data_dir).toArrow()) for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job, job_results):
    return job_results[job].result()
