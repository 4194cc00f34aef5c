"""Fixtures for the corpus operator tests."""

import os

import pytest

from panelsmith.llm import joins


@pytest.fixture(params=["broadcast", "shuffled"])
def join_route(request, monkeypatch):
    """Run a test once with broadcast joins and once with the shuffle joins used for large tables."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)


@pytest.fixture(scope="session")
def large_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
