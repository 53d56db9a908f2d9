import pytest

from gapcast.llm import spread


@pytest.fixture(params=["broadcast", "tiled"])
def either_look_up(request, monkeypatch) -> None:
    """Run a test twice: with the default broadcast threshold and with broadcast lookups disabled."""
    if request.param == "tiled":
        monkeypatch.setattr(spread, "MAX_BROADCAST_BYTES", -1)
