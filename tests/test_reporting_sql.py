"""Every report job equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from leadflow.plans import reporting
from tests.oracle import assert_same


@pytest.mark.parametrize("name", sorted(reporting.SQL))
def test_report_matches_sql(spark, tables, name):
    df = getattr(reporting, name)(spark, tables)
    assert_same(df, reporting.SQL[name], tables)
