"""Data directory fixtures used only by the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
