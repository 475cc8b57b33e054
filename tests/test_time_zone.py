"""Results do not depend on the session time zone: local days come from the `tz` argument."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from leadflow.plans import reporting
from tests.builders import table
from tests.oracle import assert_same


@pytest.fixture
def tokyo(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("name", ["daily_queue", "daily_kpis", "recent_audit", "sla_breaches", "followups_today"])
def test_reports_in_another_session_zone(tokyo, tables, name):
    assert_same(getattr(reporting, name)(tokyo, tables), reporting.SQL[name], tables)
