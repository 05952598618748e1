"""Every analysis with reference SQL agrees with it, on the regular and the odd tables.

The odd tables hold NULL ids, repeated rows, repeated catalog keys and
malformed timestamps, so they exercise the edge rules as well as the sizes.
"""

from __future__ import annotations

import os

import pytest

from encore.plans import jobs
from encore.sql import reference_sql
from tests.conftest import assert_same_rows, data_root

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    result = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(result, tables_dir, SQL[name])
