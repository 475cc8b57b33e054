"""Staffing against a moment-by-moment model, and the codes of the reporting export (all people are made up)."""

from __future__ import annotations

import hmac
import random
from collections import Counter

from pyspark.sql import functions as F

from leadflow.operators.exports import reporting_export
from leadflow.operators.staffing import staffing_coverage
from leadflow.plans import service_times
from leadflow.streaming.jobs import stream_presence
from tests.builders import T0, at, table

SPANS = "email string, span_start timestamp, span_end timestamp"


def plain_coverage(spans, arrivals):
    """Per hour after T0 (in minutes): arrivals, unattended, agents, peak, minutes; all times are whole minutes."""
    connected = lambda minute: {e for e, a, b in spans if a <= minute < b}
    out = {}
    for hour in range(-2, 12):
        minutes = range(60 * hour, 60 * hour + 60)
        present = {m: connected(m) for m in minutes}
        came = Counter(m for m in arrivals if m in minutes)
        agents = set().union(*present.values())
        if came or agents:
            out[hour] = (came.total(), sum(n for m, n in came.items() if not present[m]), len(agents),
                         max(map(len, present.values())), float(sum(map(len, present.values()))))
    return out


def test_coverage_equals_a_model_of_every_minute(spark):
    pick = random.Random(9)
    for spans_each in (0, 1, 4):
        spans = []
        for agent in "abcde":
            edges = sorted(pick.sample([-60, 0, 60, 61, 119, 120, 180, *range(-100, 500)], 2 * spans_each))
            spans += [(agent, a, b) for a, b in zip(edges[::2], edges[1::2]) if a < b]
        arrivals = [pick.randrange(-100, 600) for _ in range(40)] + [b for _, _, b in spans] + [a for _, a, _ in spans]
        given = spark.createDataFrame([(e, at(minutes=a), at(minutes=b)) for e, a, b in spans], SPANS)
        leads = table(spark, "leads", [{"message_id": str(i), "created_at": at(minutes=m)} for i, m in enumerate(arrivals)])
        found = {round((r.hour.timestamp() - T0.replace(tzinfo=None).timestamp()) / 3600): tuple(r)[1:] for r in staffing_coverage(given, leads).collect()}
        assert found == plain_coverage(spans, arrivals)


def test_coverage_accounts_for_all_leads_and_spans(spark, small_tables):
    hours = service_times.staffing_coverage(spark, small_tables)
    spans = stream_presence(spark, small_tables).agg(F.sum(F.unix_micros("span_end") - F.unix_micros("span_start"))).first()[0]
    arrivals, minutes, rows, distinct = hours.agg(F.sum("arrivals"), F.sum("connected_minutes"), F.count("*"), F.count_distinct("hour")).first()
    assert arrivals == spark.read.parquet(f"{small_tables}/leads.parquet").count() and rows == distinct
    assert abs(minutes - spans / 60e6) < 1e-3


def test_export_links_phones_by_keyed_codes(spark):
    leads = table(spark, "leads", [
        {"message_id": "m1", "linea": "+598 99 123 456", "nombre": "Ana", "agente": "x", "estado": "NUEVO"},
        {"message_id": "m2", "linea": "n/a"}, {"message_id": "m3", "linea": "099123456"}])
    sales = table(spark, "ventas", [
        {"id": "s1", "message_id": "m3", "cliente_telefono": "99 123 456", "producto": "porta", "backoffice_status": "OK"},
        {"id": "s2", "message_id": None, "cliente_telefono": "098000000"}, {"id": "s3", "message_id": "unknown"}])
    rows = {r.id: r for r in reporting_export(leads, sales, "a made-up secret").collect()}
    code = lambda key, secret=b"a made-up secret": hmac.new(secret, key.encode(), "sha256").hexdigest()
    assert {i: r.customer for i, r in rows.items()} == {
        "id-m1": code("99123456"), "id-m2": None, "id-m3": code("99123456"), "s1": code("99123456"), "s2": code("98000000"), "s3": None}
    assert {i: r.lead_id for i, r in rows.items() if r.source == "ventas"} == {"s1": "id-m3", "s2": None, "s3": None}
    long = b"x" * 100
    assert reporting_export(leads, sales, long).filter("id = 's2'").first().customer == code("98000000", long)
    drawn = [reporting_export(leads, sales).filter("id = 's2'").first().customer for _ in range(2)]
    assert len({*drawn, code("98000000")}) == 3


def test_secret_stays_out_of_plans(spark):
    given = reporting_export(table(spark, "leads", []), table(spark, "ventas", []), "a made-up secret")
    plan = given._jdf.queryExecution().toString()
    pads = [bytes(b ^ x for b in b"a made-up secret") for x in (0, 0x36, 0x5C)]
    assert not any(p.hex().upper() in plan.upper() or p.decode("latin1") in plan for p in pads)
