import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the recorded tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
