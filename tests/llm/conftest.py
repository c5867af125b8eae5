"""Fixtures for the corpus tests."""

import pytest

from playledger.llm.rank_files import read_ranks


@pytest.fixture(scope="session")
def ranks():
    """Load the default BPE vocabulary."""
    return read_ranks()
