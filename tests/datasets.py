"""Folders of the stored test tables, under the root named by ``TEST_DATA_DIR``."""

from __future__ import annotations

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """The folder of tables ``name`` (``sf0.001``, ``sf0.01``, ``sf0.1``) under the test data root."""
    return os.path.join(DATA_ROOT, name)


def odd_dir() -> str:
    """Tables with nulls, repeated rows and repeated keys, beside the scale-factor folders."""
    return os.path.join(DATA_ROOT, "odd")
