"""Folders of test tables, below the folder named by TEST_DATA_DIR."""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def odd_tables() -> str:
    return os.path.join(data_root(), "odd")
