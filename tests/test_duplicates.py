"""Phone-repeat and sale-repeat checks: reference SQL, boundary cases and a sequential model."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from leadflow.operators import dedup
from leadflow.plans import duplicates
from leadflow.sources.tables import read_table
from tests.oracle import assert_same

T0 = datetime(2026, 11, 1, 12, 0, 0, tzinfo=timezone.utc)


@pytest.mark.parametrize("name", sorted(duplicates.SQL))
def test_duplicate_jobs_match_sql(spark, tables, name):
    assert_same(getattr(duplicates, name)(spark, tables), duplicates.SQL[name], tables)


def test_phone_window_is_strict(spark):
    rows = [("a", "094400817", T0), ("b", "094400817", T0 + timedelta(hours=23, minutes=59, seconds=59)),
            ("c", "+598 9440 0817", T0 + timedelta(hours=24)), ("d", "n/a", T0),
            ("e", "094400817", T0 + timedelta(hours=48))]
    df = spark.createDataFrame(rows, "message_id string, linea string, created_at timestamp")
    got = {r.message_id: (r.phone_key, r.match_count) for r in dedup.flag_phone_duplicates(df).collect()}
    assert got == {"a": ("94400817", 0), "b": ("94400817", 1), "c": ("94400817", 1),
                   "d": (None, 0), "e": ("94400817", 0)}


def test_unmatchable_stored_phone_is_not_found(spark):
    rows = [("a", "+598 9440 0817", T0), ("b", "094400817", T0 + timedelta(minutes=1))]
    df = spark.createDataFrame(rows, "message_id string, linea string, created_at timestamp")
    got = {r.message_id: r.match_count for r in dedup.flag_phone_duplicates(df).collect()}
    assert got == {"a": 0, "b": 0}
    norm = {r.message_id: r.match_count
            for r in dedup.flag_phone_duplicates(df, normalize_stored=True).collect()}
    assert norm == {"a": 0, "b": 1}


def _sequential_guard(rows, seconds=60):
    """Sequential model: decide each sale in (created_at, id) order."""
    import re
    accepted, out = [], {}
    for sid, agent, phone, ts in sorted(rows, key=lambda r: (r[3], r[0])):
        digits = re.sub("[^0-9]", "", phone or "")
        key = digits[-8:] if digits else None
        rejected = False
        if key is not None and agent is not None:
            for a_agent, a_phone, a_ts in accepted:
                if a_agent == agent and (a_phone or "")[-8:] == key and a_ts > ts - timedelta(seconds=seconds):
                    rejected = True
        out[sid] = not rejected
        if not rejected:
            accepted.append((agent, phone, ts))
    return out


def test_rejected_sales_start_no_window(spark):
    rows = [("s0", "ag", "094400817", T0), ("s1", "ag", "094400817", T0 + timedelta(seconds=40)),
            ("s2", "ag", "094400817", T0 + timedelta(seconds=80)),
            ("s3", "ag", "094400817", T0 + timedelta(seconds=140)),
            ("s4", "other", "094400817", T0 + timedelta(seconds=10)),
            ("s5", None, "094400817", T0 + timedelta(seconds=1)),
            ("s6", "ag", "094400817", T0 + timedelta(seconds=199, microseconds=999999))]
    df = spark.createDataFrame(rows, "id string, agente string, cliente_telefono string, created_at timestamp")
    got = {r.id: r.accepted for r in dedup.suppress_repeat_sales(df).collect()}
    assert got == {"s0": True, "s1": False, "s2": True, "s3": True, "s4": True, "s5": True, "s6": False}


def test_sale_guard_equals_sequential_model(spark, tables):
    sales = read_table(spark, tables, "ventas").select("id", "agente", "cliente_telefono", "created_at")
    rows = [(r.id, r.agente, r.cliente_telefono, r.created_at) for r in sales.collect()]
    got = {r.id: r.accepted for r in dedup.suppress_repeat_sales(sales).collect()}
    assert got == _sequential_guard(rows)
    assert not all(got.values())


def test_new_leads_flags_equal_the_whole_table_flags(spark, tables):
    leads = read_table(spark, tables, "leads")
    stored, new = leads.filter("created_at < '2026-11-20'"), leads.filter("created_at >= '2026-11-20'")
    got = {r.message_id: r.match_count for r in dedup.flag_new_leads(stored, new).collect()}
    whole = {r.message_id: r.match_count for r in dedup.flag_phone_duplicates(leads).collect()}
    assert got and got == {k: whole[k] for k in got}
    repeated = [r.message_id for r in dedup.repeated_new_leads(stored, new).collect()]
    assert repeated and sorted(repeated) == sorted(k for k, n in got.items() if n)


def test_long_bursts_equal_the_sequential_rule(spark, tables):
    import random
    random.seed(7)
    # A made-up hot group: one agent selling to one phone every few seconds, plus other groups.
    rows, t = [], T0
    for i in range(2000):
        t = t + timedelta(seconds=random.choice([5, 20, 35, 59, 60, 61]))
        phone = random.choice(["094400817", "094400817", "+598 9440 0817"])
        rows.append((f"h{i:05d}", "hot", phone, t))
    for i in range(300):
        rows.append((f"o{i:04d}", f"ag{i % 7}", f"09{random.randint(0, 3)}000000", T0 + timedelta(seconds=random.randint(0, 900))))
    df = spark.createDataFrame(rows, "id string, agente string, cliente_telefono string, created_at timestamp")
    want = _sequential_guard(rows)
    assert {r.id: r.accepted for r in dedup.suppress_repeat_sales(df).collect()} == want
    sales = read_table(spark, tables, "ventas").select("id", "agente", "cliente_telefono", "created_at")
    real = [(r.id, r.agente, r.cliente_telefono, r.created_at) for r in sales.collect()]
    got = {r.id: r.accepted for r in dedup.suppress_repeat_sales(sales).collect()}
    assert got == _sequential_guard(real)


def test_phone_key_boundaries(spark):
    rows = [("a", "090000001"), ("b", "9000 0001"), ("c", "123"), ("d", "n/a"), ("e", None), ("f", "")]
    df = spark.createDataFrame(rows, "message_id string, linea string")
    got = {r.message_id: (r.phone_key, r.matchable) for r in dedup.add_phone_keys(df).collect()}
    assert got == {"a": ("90000001", True), "b": ("90000001", False), "c": ("123", True),
                   "d": (None, False), "e": (None, False), "f": (None, False)}
    norm = {r.message_id: r.matchable for r in dedup.add_phone_keys(df, normalize_stored=True).collect()}
    assert norm == {"a": True, "b": True, "c": True, "d": False, "e": False, "f": False}
