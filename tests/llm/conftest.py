import pytest


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return the directory containing the corpus tables at the smallest scale factor."""
    return str(data_dir / "sf0.001")
