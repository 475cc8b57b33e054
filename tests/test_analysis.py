"""Leads against sales, people behind records, revenue, forecasts and load previews (all people are made up)."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadflow.operators.forecast import forecast_enquiries
from leadflow.operators.matching import attribute_sales, lead_timeline, reconcile_sales
from leadflow.operators.people import components, link_customers
from leadflow.operators.revenue import amount, sales_revenue
from leadflow.plans import analysis
from tests.builders import T0, at, table
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["reconcile_sales", "attribute_sales", "lead_timeline"])
def test_jobs_equal_sql(spark, tables, name):
    assert_same(getattr(analysis, name)(spark, tables), getattr(analysis, f"{name.upper()}_SQL"), tables)


def test_lost_sales_are_looked_for_by_phone(spark):
    lead = lambda m, estado, linea=None, resultado=None: {"message_id": m, "estado": estado, "linea": linea, "resultado": resultado, "agente": "a"}
    leads = table(spark, "leads", [lead("lost", "Venta", "+598 99 123 456"), lead("no phone", "X", "n/a", "VENTA"), lead("open", "NUEVO"), lead("both", "VENTA")])
    sale = lambda i, m, phone=None: {"id": i, "message_id": m, "cliente_telefono": phone}
    sales = table(spark, "ventas", [sale("1", None, "99123456"), sale("2", None), sale("3", "open", "099123456"), sale("4", "both"), sale("5", "both"), sale("6", "gone")])
    got = {r.message_id: tuple(r)[1:] for r in reconcile_sales(leads, sales).collect()}
    assert got == {"lost": ("lost", "a", 0, 2), "no phone": ("lost", "a", 0, 0), "open": ("not_marked", "a", 1, 0),
                   "both": ("equal", "a", 2, 0), None: ("no_lead", None, 2, 0), "gone": ("no_lead", None, 1, 0)}


def test_sales_credit_their_key_or_the_latest_earlier_lead_of_the_phone(spark):
    lead = lambda m, minute, phone: {"message_id": m, "linea": phone, "created_at": at(minutes=minute), "origen": f"from {m}"}
    leads = table(spark, "leads", [lead("a", 0, "099123456"), lead("b", 5, "99123456"), lead("c", 5, "99123456"), lead("late", 60, "99123456"), lead("x", 0, "n/a")])
    sale = lambda i, m, minute, phone="99123456": {"id": i, "message_id": m, "cliente_telefono": phone, "created_at": at(minutes=minute)}
    sales = table(spark, "ventas", [sale("1", "late", 10), sale("2", None, 5), sale("3", "other", 1.5), sale("4", None, -1), sale("5", None, 9, "n/a")])
    got = {r.id: (r.match, r.lead_message_id, r.minutes) for r in attribute_sales(sales, leads).collect()}
    assert got == {"1": ("key", "late", -50.0), "2": ("phone", "c", 0.0), "3": ("phone", "a", 1.5), "4": ("none", None, None), "5": ("none", None, None)}


def test_timeline_puts_undated_events_last(spark):
    leads = table(spark, "leads", [{"message_id": "a", "created_at": at(minutes=2)}])
    audit = table(spark, "audit_logs", [{"id": i, "timestamp": t, "target": m, "action": "x"} for i, t, m in
                                       [(9, None, "a"), (10, None, "a"), (3, at(0), "a"), (4, at(0), "unknown"), (5, at(0), None)]])
    nothing = [table(spark, name, []) for name in ("ventas", "lead_updates", "lead_actions", "sale_actions")]
    got = sorted((r.step, r.ref, r.minutes) for r in lead_timeline(leads, *nothing, audit).collect())
    assert got == [(1, "3", None), (2, "id-a", 2.0), (3, "10", None), (4, "9", None)]


def plain_people(records: dict[str, list[str]]) -> dict[str, tuple[str, int]]:
    """Smallest record and number of records of each record's person, by repeated merging of sets."""
    groups = [({name}, set(ids)) for name, ids in records.items()]
    merged = []
    for names, ids in groups:
        for other in [m for m in merged if m[1] & ids]:
            merged.remove(other)
            names, ids = names | other[0], ids | other[1]
        merged.append((names, ids))
    return {n: (min(names), len(names)) for names, _ in merged for n in names}


def test_people_equal_merged_sets(spark):
    pick = random.Random(4)
    some = lambda kind, n: pick.choice([None, "", *[f"{kind}{i:03d}" for i in range(n)]])
    leads = [{"message_id": f"{i:03d}", "linea": some("0", 60), "documento": some("5", 60), "email": some("e", 60)} for i in range(60)]
    # One chain of 40 records, each sharing one identifier with the next.
    leads += [{"message_id": f"chain{i:02d}", "linea": f"7{(i + 1) // 2:04d}", "documento": f"8{i // 2:04d}"} for i in range(40)]
    sales = [{"id": "s1", "cliente_telefono": "+70 003", "cliente_email": " ANA@x.uy\n"}, {"id": "s2", "cliente_email": "ana@x.uy"}, {"id": "s3", "cliente_cedula": "7.000-3"}]
    given = {f"leads:id-{r['message_id']}": [f"{k}:{r[c]}" for k, c in (("p", "linea"), ("d", "documento"), ("e", "email")) if r.get(c)] for r in leads}
    given |= {"ventas:s1": ["p:70003", "e:ana@x.uy"], "ventas:s2": ["e:ana@x.uy"], "ventas:s3": ["d:70003"]}
    found = link_customers(table(spark, "leads", leads), table(spark, "ventas", sales))
    got = {f"{r.source}:{r.id}": (r.person, r.records) for r in found.collect()}
    assert got == plain_people(given)
    apart = link_customers(table(spark, "leads", []), table(spark, "ventas", sales), ["ana@x.uy"])
    assert {r.records for r in apart.collect()} == {1}
    assert link_customers(table(spark, "leads", []), table(spark, "ventas", [])).count() == 0


def test_components_of_stars_and_long_chains(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)]
    random.Random(1).shuffle(chain)
    star = [("m", f"{'az'[i % 2]}{i}") for i in range(300)]
    found = {r.node: r.parent for r in components(spark.createDataFrame(chain + star, "a string, b string")).collect()}
    assert found == {f"c{i:03d}": "c000" for i in range(1, 201)} | {n: "a0" for n in ["m", *[b for _, b in star]] if n != "a0"}


def test_amounts_are_read_from_text(spark):
    texts = {"1.290": 1290, "$ 2.490,50": "2490.50", "1290.5": "1290.50", "1,234,567": 1234567, "1.234.5": "1234.50", " 7 ": 7, "0,05": "0.05",
             "9" * 18: "9" * 18, "9" * 19: None, "gratis 3 meses": None, "$": None, "": None, ".5": None, "5.": None, "1..5": None, "-5": None, "١": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", amount(F.col("t")).alias("a")).collect()
    assert {r.t: r.a for r in rows} == {t: None if a is None else Decimal(a) for t, a in texts.items()}


def test_revenue_counts_accepted_sales_by_local_month(spark):
    first = dt.datetime(2026, 11, 1, 3, tzinfo=dt.timezone.utc)
    sale = lambda i, seconds, revenue, price=None, agent="a": {
        "id": i, "agente": agent, "cliente_telefono": "99123456", "created_at": first + dt.timedelta(seconds=seconds), "revenue": revenue, "venta_precio": price, "producto": "porta"}
    sales = table(spark, "ventas", [sale("1", -1, "10"), sale("2", 10, "99"), sale("3", 100, "1.290", "gratis"), sale("4", 200, " ", "\n"), sale("5", 0, None, None, None)])
    got = {(r.month.month, r.agente): tuple(r)[3:] for r in sales_revenue(sales).collect()}
    assert got == {(10, "a"): (1, Decimal(10), None, 0), (11, "a"): (2, Decimal(1290), None, 1), (11, None): (1, None, None, 0)}


def test_forecast_beats_the_week_before_and_ignores_later_leads(spark, tables):
    start = analysis.FORECAST_START
    leads = spark.read.parquet(f"{tables}/leads.parquet")
    rows = analysis.forecast_enquiries(spark, tables).orderBy("hour").collect()
    began = start.replace(tzinfo=None)
    assert [r.hour for r in rows] == [began + dt.timedelta(hours=h) for h in range(168)]
    counts = defaultdict(int)
    for (t,) in leads.select("created_at").collect():
        counts[(t - began) // dt.timedelta(hours=1)] += 1
    assert [r.actual for r in rows] == [counts[h] for h in range(168)]
    miss = lambda expected: sum((e - counts[h]) ** 2 for h, e in enumerate(expected))
    assert miss([r.expected for r in rows]) <= miss([counts[h - 168] for h in range(168)])
    before = forecast_enquiries(leads.filter(F.col("created_at") < F.lit(start)), start).orderBy("hour").collect()
    assert all(abs(a.expected - b.expected) < 1e-9 and b.actual == 0 for a, b in zip(rows, before))


@pytest.mark.parametrize("hours", [[], [1], [-1], [-200, -1], [-2000] * 9])
def test_forecast_of_few_leads(spark, hours):
    leads = table(spark, "leads", [{"message_id": str(i), "created_at": at(hours=h)} for i, h in enumerate(hours)])
    rows = forecast_enquiries(leads, T0).collect()
    assert len(rows) == 168 and all(r.expected >= 0 for r in rows)
    assert (sum(r.expected for r in rows) > 0) == (hours in ([-1], [-200, -1]))
