from __future__ import annotations

import pytest


@pytest.fixture
def sample_folder(folders) -> str:
    """Return the dataset folder that contains a realistic corpus."""
    return folders["sample"]
