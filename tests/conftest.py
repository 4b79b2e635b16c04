import os
import tempfile

import pytest

from shopfloor.session import configured_work_dir, local_session, use_local_work_dir


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="shopfloor-tests")
    if configured_work_dir(session) is None:
        use_local_work_dir(session, tempfile.mkdtemp(prefix="shopfloor-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]
