import os
import tempfile

import pytest

from tessera.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 landing folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tessera-tests-")
    session = local_session("tessera-tests", cores=4, shuffle_partitions=8, checkpoint_dir=f"{work}/shared")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def landing(spark, tmp_path):
    """Writes small landing tables, each given as rows and schema, and returns their folder."""
    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write
