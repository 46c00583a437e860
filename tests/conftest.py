import os

import pytest

from searchtrends.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    s = build_session("local[4]", app="searchtrends-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": str(checkpoints)})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(checkpoints))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


def rows(df, *cols):
    """Sorted plain tuples of a DataFrame (optionally of some columns)."""
    if cols:
        df = df.select(*cols)
    return sorted((tuple(r) for r in df.collect()), key=repr)
