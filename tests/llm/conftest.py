"""Fixtures that force small tables through the code paths used for large tables."""

import pytest

from larder.llm import tables
from larder.operators import joins


@pytest.fixture
def nothing_is_light(monkeypatch):
    """Make every table fail the broadcast size check, and salt join keys with more than 40 rows."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 40)
