"""Jobs compared with reference SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from ledgerlake.plans import  search_reports


def test_flagship_counts_on_smallest_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    n = assert_same_rows(
        search_reports.active_manufacturers(spark, root), search_reports.ACTIVE_MANUFACTURERS_SQL, root
    )
    assert n >= 0
