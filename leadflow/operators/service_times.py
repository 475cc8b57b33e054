"""How fast and how reliably customers are served: response times, call-backs, contact history and presence."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.phones import phone_key
from leadflow.functions.times import DEFAULT_TZ, MICROS_PER_DAY, MICROS_PER_SECOND, local_date, micros_between, ts_lit
from leadflow.operators.agents import normalized_email
from leadflow.operators.dedup import suppress_repeat_sales
from leadflow.operators.lifecycle import FOLLOW_UP, status_steps
from leadflow.operators.ordering import with_position, with_previous

MICROS_PER_MINUTE = 60.0 * MICROS_PER_SECOND
QUANTILES = {"min_minutes": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "max_minutes": 1.0}


def response_times(leads: DataFrame, updates: DataFrame) -> DataFrame:
    """Per agent, minutes from a lead's assignment to its first call outcome, as exact quantiles.

    Times are ranked per agent over many tasks and a quantile is read from the two ranks around it, so
    an agent with very many leads needs no list of them.
    """
    assigned = leads.filter(F.col("agente").isNotNull() & F.col("fecha_asignacion").isNotNull()).select(
        "id", "message_id", "agente", "fecha_asignacion")
    calls = updates.select(F.col("message_id").alias("_key"), "event_ts")
    answered = (assigned.join(calls, (F.col("message_id") == F.col("_key")) & (F.col("event_ts") >= F.col("fecha_asignacion")))
                .groupBy("id", "agente", "fecha_asignacion").agg(F.min("event_ts").alias("first"))
                .select("id", "agente", (micros_between(F.col("fecha_asignacion"), F.col("first"))
                                         / F.lit(MICROS_PER_MINUTE)).alias("minutes")))
    ranked = with_position(answered, [F.col("minutes"), F.col("id")], "rank", ["agente"])
    counts = ranked.groupBy("agente").agg(F.count(F.lit(1)).alias("answered"))
    values = []
    for name, q in QUANTILES.items():
        place = 1 + F.lit(q) * (F.col("answered") - 1)
        values += [F.max(F.when(F.col("rank") == F.floor(place), F.col("minutes"))).alias(f"_low_{name}"),
                   F.max(F.when(F.col("rank") == F.ceil(place), F.col("minutes"))).alias(f"_high_{name}"),
                   F.max(place - F.floor(place)).alias(f"_part_{name}")]
    spread = ranked.join(counts, "agente").groupBy("agente", "answered").agg(*values)
    total = assigned.groupBy("agente").agg(F.count(F.lit(1)).alias("assigned"))
    return total.join(spread, "agente", "left").select(
        "agente", "assigned", F.coalesce("answered", F.lit(0)).alias("answered"),
        *[(F.col(f"_low_{n}") + F.col(f"_part_{n}") * (F.col(f"_high_{n}") - F.col(f"_low_{n}"))).alias(n)
          for n in QUANTILES])


def callback_punctuality(leads: DataFrame, updates: DataFrame, as_of: datetime) -> DataFrame:
    """Each call-back time that a call outcome promised, with what the next call of the lead made of it."""
    steps = status_steps(leads, updates).filter("found").select(
        "seq", "message_id", "actor", "event_ts", "new_estado", F.col("rellamar_en").alias("due_at"))
    # In descending order the row before is the next call.
    calls = with_previous(steps, [F.col("seq").desc()], ["message_id"], ["event_ts"], "next_")
    promised = calls.filter((F.col("new_estado") == FOLLOW_UP) & F.col("due_at").isNotNull())
    called = F.col("next_event_ts") >= F.col("due_at")
    result = (F.when(called, "called").when(F.col("next_event_ts").isNotNull(), "replaced")
              .when(F.col("due_at") < ts_lit(as_of), "overdue").otherwise("pending"))
    late = micros_between(F.col("due_at"), F.col("next_event_ts")) / F.lit(MICROS_PER_MINUTE)
    return promised.select("seq", "message_id", "actor", "due_at", result.alias("result"),
                           F.when(called, late).alias("minutes_late"))


def customer_history(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per phone key in leads or sales; a sale submitted twice counts once."""
    accepted = suppress_repeat_sales(sales).filter("accepted").select("id")
    asked = leads.select(phone_key(F.col("linea")).alias("phone_key"), "agente", "created_at", F.lit(False).alias("sale"))
    bought = sales.join(accepted, "id", "left_semi").select(
        phone_key(F.col("cliente_telefono")).alias("phone_key"), "agente", "created_at", F.lit(True).alias("sale"))
    contacts = asked.unionByName(bought).filter(F.col("phone_key").isNotNull())
    history = contacts.groupBy("phone_key").agg(
        F.count_if(~F.col("sale")).alias("enquiries"), F.count_if("sale").alias("sales"),
        F.min("created_at").alias("first_contact"), F.max("created_at").alias("last_contact"),
        F.min(F.when(F.col("sale"), F.col("created_at"))).alias("first_sale"),
        F.array_sort(F.collect_set("agente")).alias("agents"))
    firsts = history.filter(F.col("first_sale").isNotNull()).select("phone_key", "first_sale")
    before = (asked.join(firsts, "phone_key").filter(F.col("created_at") <= F.col("first_sale"))
              .groupBy("phone_key").agg(F.count(F.lit(1)).alias("before")))
    counted = F.when(F.col("first_sale").isNotNull(), F.coalesce("before", F.lit(0)))
    return history.join(before, "phone_key", "left").select(
        "phone_key", "enquiries", "sales", "first_contact", "last_contact", "first_sale",
        counted.alias("enquiries_before_sale"), "agents")


def agent_connected_minutes(spans: DataFrame, leads: DataFrame, updates: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per agent and local day: minutes within connected spans, cut at midnight, and stored leads handled."""
    days = F.sequence(local_date(F.col("span_start"), tz), local_date(F.col("span_end"), tz))
    midnight = lambda day: F.to_utc_timestamp(F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY), tz)
    pieces = spans.withColumn("day", F.explode(days))
    begin = F.greatest("span_start", midnight(F.col("day")))
    end = F.least("span_end", midnight(F.date_add("day", 1)))
    present = (pieces.withColumn("_us", micros_between(begin, end)).filter("_us > 0")
               .groupBy("email", "day").agg((F.sum("_us") / F.lit(MICROS_PER_MINUTE)).alias("connected_minutes")))
    stored = leads.select("message_id").distinct()
    handled = (updates.filter(F.col("actor").isNotNull())
               .select(normalized_email(F.col("actor")).alias("email"), local_date(F.col("event_ts"), tz).alias("day"), "message_id")
               .distinct().join(stored, "message_id", "left_semi")
               .groupBy("email", "day").agg(F.count(F.lit(1)).alias("leads_handled")))
    return present.join(handled, ["email", "day"], "full").select(
        "email", "day", F.coalesce("connected_minutes", F.lit(0.0)).alias("connected_minutes"),
        F.coalesce("leads_handled", F.lit(0)).alias("leads_handled"))
