"""Shared test helpers: folders of landed tables and row normalisation."""

from __future__ import annotations

import os
from collections import Counter

from tests.compare import spark_rows


def tables(name: str) -> str:
    """Folder of one set of landed tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def norm_ts(v):
    return v.strftime("%Y-%m-%d %H:%M:%S.%f") if v is not None else None


def as_counter(df) -> Counter:
    return Counter(spark_rows(df))
