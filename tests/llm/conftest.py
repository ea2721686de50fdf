import pytest

from carbonpanel.llm import blocks, parcels, staging


@pytest.fixture
def in_small_parts(as_if_large, monkeypatch):
    """Force the large-table code paths, with tiny blocks, many shards and broadcasting disabled."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(parcels, "RECORDS_PER_SHARD", 6_000)
    monkeypatch.setattr(parcels, "FAN_OUT", 7)
    monkeypatch.setattr(staging, "BROADCAST_BYTES", -1)


@pytest.fixture(params=["as_is", "in_small_parts"])
def either_route(request):
    if request.param != "as_is":
        request.getfixturevalue(request.param)
