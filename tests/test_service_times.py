"""Response times, call-backs, contact history and presence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadflow.operators import service_times as st
from leadflow.plans import service_times as jobs
from leadflow.streaming.jobs import stream_presence
from tests.builders import at, table
from tests.oracle import assert_same


def test_response_times_equal_sql(spark, tables):
    assert_same(jobs.response_times(spark, tables), jobs.RESPONSE_TIMES_SQL, tables)


def test_callbacks_are_called_replaced_overdue_or_pending(spark):
    leads = table(spark, "leads", [{"message_id": m} for m in ("a", "b", "c")])
    call = lambda seq, m, minute, due=None, estado="SEGUIMIENTO", tries=None: {
        "seq": seq, "message_id": m, "event_ts": at(minutes=minute), "estado": estado, "actor": "x",
        "rellamar_en": None if due is None else at(minutes=due), "nocontacto_intentos": tries}
    updates = table(spark, "lead_updates", [
        call(1, "a", 0, 10), call(2, "a", 5, 20), call(3, "a", 21.5, 90), call(4, "b", 0, 30), call(5, "c", 0, 10, tries=3),
        call(6, "unknown", 0, 10), call(7, "b", 30, None)])
    got = {r.seq: (r.result, r.minutes_late) for r in st.callback_punctuality(leads, updates, at(minutes=60)).collect()}
    assert got == {1: ("replaced", None), 2: ("called", 1.5), 3: ("pending", None), 4: ("called", 0.0)}
    later = st.callback_punctuality(leads, updates, at(minutes=91)).filter("seq = 3").first()
    assert later.result == "overdue"


def test_customer_history_joins_both_tables_by_phone(spark):
    leads = table(spark, "leads", [
        {"message_id": "1", "linea": "094400817", "agente": "b", "created_at": at(0)},
        {"message_id": "2", "linea": "+598 9440 0817", "created_at": at(500)},
        {"message_id": "3", "linea": "n/a"}, {"message_id": "4", "linea": "091111111", "created_at": at(1)}])
    sale = lambda i, s: {"id": i, "agente": "a", "cliente_telefono": "094400817", "created_at": at(s)}
    sales = table(spark, "ventas", [sale("s1", 100), sale("s2", 110), sale("s3", 900)])
    got = {r.phone_key: r for r in st.customer_history(leads, sales).collect()}
    assert set(got) == {"94400817", "91111111"}
    one, other = got["94400817"], got["91111111"]
    assert (one.enquiries, one.sales, one.enquiries_before_sale, one.agents) == (2, 2, 1, ["a", "b"])
    assert one.first_sale == at(100).replace(tzinfo=None) and one.last_contact == at(900).replace(tzinfo=None)
    assert (other.enquiries, other.sales, other.first_sale, other.enquiries_before_sale, other.agents) == (1, 0, None, None, [])


def test_connected_minutes_are_cut_at_local_midnight_and_add_up(spark, small_tables):
    utc = lambda *a: dt.datetime(2026, 11, *a, tzinfo=dt.timezone.utc)
    spans = spark.createDataFrame([("x", utc(10, 2, 50), utc(10, 3, 15))], "email string, span_start timestamp, span_end timestamp")
    leads = table(spark, "leads", [{"message_id": "a"}])
    update = lambda seq, m, actor: {"seq": seq, "message_id": m, "actor": actor, "event_ts": utc(10, 4), "estado": "X"}
    updates = table(spark, "lead_updates", [update(1, "a", " X "), update(2, "a", "x"), update(3, "b", "x"), update(4, "a", None)])
    got = {r.day: (r.connected_minutes, r.leads_handled) for r in st.agent_connected_minutes(spans, leads, updates).collect()}
    assert got == {dt.date(2026, 11, 9): (10.0, 0), dt.date(2026, 11, 10): (15.0, 1)}
    total = jobs.agent_connected_minutes(spark, small_tables).agg(F.sum("connected_minutes")).first()[0]
    length = (F.unix_micros("span_end") - F.unix_micros("span_start")) / 60e6
    assert abs(total - stream_presence(spark, small_tables).agg(F.sum(length)).first()[0]) < 1e-6
