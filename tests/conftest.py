import os
import tempfile

import pytest

from fusewatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="fusewatch-tests-")
    session = build_session("local[4]", app_name="fusewatch-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(folder, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="fusewatch-scratch-")
