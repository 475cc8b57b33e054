"""Mail parsing boundary cases and ingestion against a sequential model."""

from __future__ import annotations

from leadflow.functions.times import SNAPSHOT_AS_OF
from leadflow.operators import intake
from leadflow.sources import mail
from leadflow.sources.tables import read_table
from tests import models

MAIL_SCHEMA = "id string, date timestamp, subject string, body string, received_at timestamp"


def test_key_value_parsing_rules(spark):
    # Made-up mail bodies for the test.
    rows = [("a1", None, "s", "Nombre=A|| url = http://example.com/?a=1||NOMBRE=B||plan=||x||linea = 099 123\n", None),
            ("b2", None, "s", "Nuevo\nNOMBRE:  Ana Pérez \nTELÉFONO: +598 (90) 000-001\nPlan: Plan X|y", None),
            ("c3", None, "s", None, None)]
    df = spark.createDataFrame(rows, MAIL_SCHEMA)
    got = {r.mail_id: (r.nombre, r.linea, r.plan, r.url)
           for r in mail.parse_and_recover(df, SNAPSHOT_AS_OF).collect()}
    assert got == {"a1": ("B", "099 123", None, "http://example.com/?a=1"),
                   "b2": ("Ana Pérez", "59890000001", "Plan X", None),
                   "c3": (None, None, None, None)}
    keys = {r.mail_id: r.message_id for r in mail.parse_lead_messages(df, SNAPSHOT_AS_OF).collect()}
    assert keys["a1"] == models.mail_key("a1")


def test_ingest_equals_model_and_is_idempotent(spark, tables):
    leads, msgs = read_table(spark, tables, "leads"), read_table(spark, tables, "mail_messages")
    outcomes, inserted = intake.ingest_leads(leads, msgs, SNAPSHOT_AS_OF)
    got = {(r.mail_id, models.naive(r.received_at)): r.outcome for r in outcomes.collect()}
    want = {(k[0], models.naive(k[1])): v for k, v in
            models.ingest(models.load(tables, "leads"), models.load(tables, "mail_messages")).items()}
    assert got == want
    new_leads = leads.unionByName(inserted)
    again, more = intake.ingest_leads(new_leads, msgs, SNAPSHOT_AS_OF)
    assert more.count() == 0
    assert new_leads.groupBy("message_id").count().filter("count > 1").count() == 0
