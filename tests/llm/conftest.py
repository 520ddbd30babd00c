import pytest

from dockcast import runtime
from dockcast.llm import repeats


@pytest.fixture
def as_if_huge(monkeypatch):
    """Force the plan for a very large corpus: many buckets, a two-stage shuffle and no size-based broadcast joins."""
    monkeypatch.setattr(repeats, "MARKS_PER_BUCKET", 2000)
    monkeypatch.setattr(repeats, "DIRECT_BUCKETS", 1)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)


@pytest.fixture
def before_each_write(monkeypatch):
    """Return a function that installs a callback before each scratch table write and returns its list of results."""

    def install_hook(measure) -> list:
        measurements = []
        original_write = runtime._stored_at

        def measure_and_write(df, path):
            measurements.append(measure(df))
            return original_write(df, path)

        monkeypatch.setattr(runtime, "_stored_at", measure_and_write)
        return measurements

    return install_hook
