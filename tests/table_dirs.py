"""Folders of the test tables, below the one that ``TEST_DATA_DIR`` names."""

from __future__ import annotations

import os


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of the tables at one scale, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def odd_data() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
