"""Leads and sales held against each other: lost sales, the enquiry behind a sale, and a lead's whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.phones import phone_key
from leadflow.functions.times import MICROS_PER_SECOND, micros_between
from leadflow.operators.ordering import running_aggregates

MICROS_PER_MINUTE = 60.0 * MICROS_PER_SECOND
SOLD = ("Venta", "VENTA")


def reconcile_sales(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per message key that a lead marked sold or a sale holds, and whether both sides agree.

    `elsewhere` counts the sales with the phone of a lost sale's lead, since they may hold it under another
    key. Sales are counted per key and per phone before they meet leads, so frequent ones cost no more.
    """
    sold = F.coalesce(F.col("estado").isin(*SOLD), F.lit(False)) | F.coalesce(F.col("resultado").isin(*SOLD), F.lit(False))
    marked = leads.select(F.col("message_id").alias("_lead"), sold.alias("_sold"), "agente", phone_key(F.col("linea")).alias("_phone"))
    counts = sales.groupBy("message_id").agg(F.count(F.lit(1)).alias("sales"))
    both = marked.join(counts, F.col("_lead") == F.col("message_id"), "full").filter(
        F.col("sales").isNotNull() | F.col("_sold"))
    status = (F.when(F.col("_lead").isNull(), "no_lead").when(F.col("sales").isNull(), "lost")
              .when(~F.col("_sold"), "not_marked").otherwise("equal"))
    named = both.select(F.coalesce("message_id", "_lead").alias("message_id"), status.alias("status"), "agente",
                        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"), "_phone")
    called = (sales.select(phone_key(F.col("cliente_telefono")).alias("_called")).filter("_called IS NOT NULL")
              .groupBy("_called").agg(F.count(F.lit(1)).alias("_same")))
    lost = (F.col("status") == "lost") & (F.col("_phone") == F.col("_called"))
    return named.join(called, lost, "left").select(
        "message_id", "status", "agente", "sales", F.coalesce("_same", F.lit(0)).cast("long").alias("elsewhere"))


def attribute_sales(sales: DataFrame, leads: DataFrame) -> DataFrame:
    """Each sale with the lead of its key, else the latest earlier lead of its phone.

    The latest lead so far is carried along each phone's timeline, which is cut into ranges: a phone that
    very many leads share takes many tasks and no list of its leads.
    """
    credit = F.struct("created_at", "message_id", "origen", "utm")
    known = leads.select(F.col("message_id").alias("_key"), credit.alias("_lead"))
    bought = sales.select("id", "message_id", F.col("created_at").alias("_at"), phone_key(F.col("cliente_telefono")).alias("_phone"))
    keyed = bought.join(known, F.col("message_id") == F.col("_key"), "left")
    by_key = keyed.filter("_key IS NOT NULL").select("id", F.lit("key").alias("match"), "_at", "_lead")

    asked = leads.select(phone_key(F.col("linea")).alias("_phone"), F.col("created_at").alias("_at"), F.lit(0).alias("_kind"),
                         F.col("id"), credit.alias("_own")).filter("_phone IS NOT NULL")
    open_sales = keyed.filter("_key IS NULL").select("_phone", "_at", F.lit(1).alias("_kind"), "id")
    timeline = asked.unionByName(open_sales, allowMissingColumns=True)
    carried = running_aggregates(timeline, [F.col("_at"), F.col("_kind"), F.col("id")], ["_phone"], [("_lead", F.col("_own"), "max")])
    by_phone = carried.filter("_kind = 1").select(
        "id", F.when(F.col("_lead").isNull(), "none").otherwise("phone").alias("match"), "_at", "_lead")
    return by_key.unionByName(by_phone).select(
        "id", "match", F.col("_lead.message_id").alias("lead_message_id"), F.col("_lead.origen").alias("origen"),
        F.col("_lead.utm").alias("utm"), (micros_between(F.col("_lead.created_at"), F.col("_at")) / F.lit(MICROS_PER_MINUTE)).alias("minutes"))


def lead_timeline(leads: DataFrame, sales: DataFrame, updates: DataFrame, lead_actions: DataFrame,
                  sale_actions: DataFrame, audit: DataFrame) -> DataFrame:
    """Every event that names a stored lead, numbered per lead in order of time, undated ones last."""
    def events(rows: DataFrame, source: str, ref: str, at: str, actor: str | None, event, key: str = "message_id") -> DataFrame:
        return rows.select(
            F.col(key).alias("message_id"), F.col(at).alias("event_at"), F.lit(source).alias("source"), F.col(ref).cast("string").alias("ref"),
            (F.col(actor) if actor else F.lit(None).cast("string")).alias("actor"), event.alias("event"))

    told = (events(sales, "ventas", "id", "created_at", "agente", F.lit("sale"))
            .unionByName(events(updates, "lead_updates", "seq", "event_ts", "actor", F.col("estado")))
            .unionByName(events(lead_actions, "lead_actions", "seq", "event_ts", "actor", F.col("kind")))
            .unionByName(events(sale_actions, "sale_actions", "seq", "event_ts", "actor", F.col("kind")))
            .unionByName(events(audit, "audit_logs", "id", "timestamp", "actor", F.col("action"), "target")))
    every = (told.join(leads.select("message_id"), "message_id", "left_semi")
             .unionByName(events(leads, "leads", "id", "created_at", None, F.lit("created"))))
    order = [F.col("event_at").asc_nulls_last(), F.col("source"), F.col("ref")]
    # Dated events come first, so the latest time before an event is that of the step before it.
    steps = running_aggregates(every, order, ["message_id"], [("step", F.lit(1), "sum"), ("_before", F.col("event_at"), "max_before")])
    return steps.select("message_id", F.col("step").cast("long").alias("step"), "event_at", "source", "ref", "actor", "event",
                        (micros_between(F.col("_before"), F.col("event_at")) / F.lit(MICROS_PER_MINUTE)).alias("minutes"))
