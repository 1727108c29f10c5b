"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture
def scratch() -> str:
    """A fresh folder for one test."""
    return tempfile.mkdtemp(prefix="lowflow-run-")
