"""Listing, record and cursor queries against their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from feedmill.plans import reports, runs
from feedmill.plans.sql import available, reference_sql
from tests.compare import assert_same, duck_connection
from tests.helpers import tables

WRITES = {"publish_new_posts", "table_append", "cursor_commit", "ensure_target_table", "refresh_stored_posts"}
SETS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=SETS)
def folder(request):
    return tables(request.param)


@pytest.mark.parametrize("name", [n for n in available() if n not in WRITES])
def test_report_matches_sql(spark, folder, name):
    con = duck_connection(folder)
    assert_same(getattr(reports, name)(spark, folder), con, reference_sql(name))
