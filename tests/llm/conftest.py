from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def smallest_data(sample_data) -> str:
    return str(Path(sample_data).with_name("sf0.001"))
