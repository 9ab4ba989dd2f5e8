import os
import tempfile

import pytest

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerflow-tests-")
    session = build_session(
        master="local[4]",
        app_name="ledgerflow-tests",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
            # Small test tables: let adaptive execution keep several write
            # tasks instead of merging everything into one.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
