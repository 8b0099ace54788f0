import pytest

from cartwheel.llm import routing


@pytest.fixture(params=["direct", "relayed"])
def either_route(request, monkeypatch):
    """Run a test in both routing modes: direct (small corpora) and relayed (very large corpora)."""
    if request.param == "relayed":
        monkeypatch.setattr(routing, "_MAX_DIRECT", 1)
