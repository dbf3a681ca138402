"""Fixture for the sample corpus directory."""

import pytest


@pytest.fixture(scope="session")
def corpus(test_data) -> str:
    return str(test_data / "sf0.01")
