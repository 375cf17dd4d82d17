import os
import tempfile

import pytest

from toxsurv.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="toxsurv-tests-")
    session = build_session("local[4]", app_name="toxsurv-tests", shuffle_partitions=4,
                            **{"spark.checkpoint.dir": f"{scratch}/checkpoints",
                               "spark.toxsurv.output.dir": f"{scratch}/output"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir(spark) -> str:
    return tempfile.mkdtemp(prefix="toxsurv-scratch-")


@pytest.fixture(scope="session")
def reads():
    """How often the plan of a DataFrame reads files whose path holds a text."""
    def count(df, path: str) -> int:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        tables = [leaf for i in range(leaves.length()) if (leaf := leaves.apply(i)).getClass().getSimpleName() == "LogicalRelation"]
        return sum(path in table.relation().location().rootPaths().mkString(" ") for table in tables)
    return count
