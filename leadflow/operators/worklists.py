"""Worklists: the filtered, ordered lead and sale lists behind each screen.

States are matched exactly, case included, as stored.  Orders end with the
table key so that positions do not depend on partitioning.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.times import (
    DEFAULT_TZ, MICROS_PER_SECOND, day_bounds, micros_between, rounded_seconds, ts_lit, utc,
)
from leadflow.operators.ordering import with_position

NEW, OPEN, FOLLOW_UP, CLOSED, SOLD = "NUEVO", "ASIGNADO", "SEGUIMIENTO", "CERRADO", "Venta"
PENDING_LOAD = "Pendiente de carga"


def waiting(leads: DataFrame) -> DataFrame:
    """Queued leads nobody owns."""
    return leads.filter((F.col("estado") == NEW) & F.col("agente").isNull())


def free_queue(leads: DataFrame) -> DataFrame:
    """Queued leads nobody owns, oldest mail first (NULL mail times last): the allocation queue."""
    ranked = with_position(waiting(leads).select("message_id", "fecha_gmail"),
                           [F.col("fecha_gmail").asc_nulls_last(), F.col("message_id")])
    return ranked.select("position", "message_id", "fecha_gmail")


def open_leads(leads: DataFrame, as_of: datetime) -> DataFrame:
    """Each agent's open leads by assignment time, with whole minutes held."""
    rows = leads.filter((F.col("estado") == OPEN) & F.col("agente").isNotNull()).select(
        "agente", "message_id", "fecha_asignacion")
    ranked = with_position(rows, [F.col("fecha_asignacion").asc_nulls_last(), F.col("message_id")],
                           group=["agente"])
    secs = rounded_seconds(F.col("fecha_asignacion"), ts_lit(as_of))
    minutes = F.when(secs < 0, -F.floor(-secs / 60)).otherwise(F.floor(secs / 60)).cast("int")
    return ranked.select("agente", "position", "message_id", "fecha_asignacion",
                         minutes.alias("minutes_held"))


def followups_by_owner(leads: DataFrame, as_of: datetime) -> DataFrame:
    """Follow-ups by current owner and call-back time; `due_now` is NULL when undated."""
    rows = leads.filter((F.col("estado") == FOLLOW_UP) & F.col("agente").isNotNull()).select(
        "agente", "message_id", "rellamar_en")
    ranked = with_position(rows, [F.col("rellamar_en").asc_nulls_last(), F.col("message_id")],
                           group=["agente"])
    return ranked.select("agente", "position", "message_id", "rellamar_en",
                         (F.col("rellamar_en") <= ts_lit(as_of)).alias("due_now"))


def followups_by_original_agent(leads: DataFrame) -> DataFrame:
    """Dated follow-ups grouped by their first owner, whoever holds them now."""
    rows = leads.filter((F.col("estado") == FOLLOW_UP) & F.col("agente_original").isNotNull()
                        & F.col("rellamar_en").isNotNull()).select(
        "agente_original", "message_id", "rellamar_en")
    ranked = with_position(rows, [F.col("rellamar_en"), F.col("message_id")],
                           group=["agente_original"])
    return ranked.select("agente_original", "position", "message_id", "rellamar_en")


def followups_today(leads: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Follow-ups whose call-back falls on today's local date; earlier overdue ones are left out."""
    start, end = day_bounds(as_of, tz)
    rows = leads.filter((F.col("estado") == FOLLOW_UP) & (F.col("rellamar_en") >= ts_lit(start))
                        & (F.col("rellamar_en") < ts_lit(end))).select(
        "message_id", "agente", "rellamar_en")
    ranked = with_position(rows, [F.col("rellamar_en"), F.col("message_id")])
    return ranked.select("position", "message_id", "agente", "rellamar_en")


def stuck_leads(leads: DataFrame, as_of: datetime, minutes: int = 15) -> DataFrame:
    """Open leads held strictly longer than `minutes`, longest first, with fractional minutes."""
    held_since = ts_lit(utc(as_of) - timedelta(minutes=minutes))
    held_us = micros_between(F.col("fecha_asignacion"), ts_lit(as_of))
    rows = leads.filter((F.col("estado") == OPEN) & (F.col("fecha_asignacion") < held_since)).select(
        "message_id", "agente", "fecha_asignacion",
        (held_us / F.lit(60.0 * MICROS_PER_SECOND)).alias("minutes_held"))
    ranked = with_position(rows, [F.col("minutes_held").desc(), F.col("message_id")])
    return ranked.select("position", "message_id", "agente", "fecha_asignacion", "minutes_held")


def sla_breaches(leads: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ,
                 sla_min: int = 5, portal_min: int = 15, idle_min: int = 15) -> DataFrame:
    """Leads breaking each screen's service-level rule, one row per (rule, lead).

    One scan evaluates all four rules; `stack` turns the flags into rows.
    """
    start, end = day_bounds(as_of, tz)
    now = ts_lit(as_of)
    age_us = micros_between(F.col("created_at"), now)
    idle_us = micros_between(F.col("updated_at"), now)
    is_new = F.col("estado") == NEW
    since_midnight = F.col("created_at") >= ts_lit(start)
    today = since_midnight & (F.col("created_at") < ts_lit(end))
    m = 60 * MICROS_PER_SECOND
    flags = leads.filter(F.col("estado").isin(NEW, OPEN)).select(
        "message_id", "agente",
        F.coalesce(is_new & today & (age_us > sla_min * m), F.lit(False)).alias("dashboard"),
        F.coalesce(is_new & since_midnight & (age_us > portal_min * m), F.lit(False)).alias("portal"),
        F.coalesce(is_new & F.col("agente").isNull() & since_midnight & (age_us > sla_min * m),
                   F.lit(False)).alias("seller"),
        F.coalesce(is_new & since_midnight & (age_us > sla_min * m), F.lit(False)).alias("agent_new"),
        F.coalesce((F.col("estado") == OPEN) & F.col("agente").isNotNull()
                   & (F.col("updated_at") >= ts_lit(start)) & (idle_us > idle_min * m),
                   F.lit(False)).alias("agent_open"),
    ).filter("dashboard OR portal OR seller OR agent_new OR agent_open")
    rows = flags.select("message_id", F.expr(
        "stack(5, 'dashboard', dashboard, CAST(NULL AS STRING), 'portal', portal, CAST(NULL AS STRING), "
        "'seller', seller, CAST(NULL AS STRING), 'agent', agent_new, CAST(NULL AS STRING), "
        "'agent', agent_open, agente) AS (rule, hit, owner)"))
    return rows.filter("hit").select("rule", "message_id", F.col("owner").alias("agente"))


def backoffice_pending(sales: DataFrame) -> DataFrame:
    """Sales waiting for back-office loading (status NULL or exactly 'Pendiente de carga')."""
    rows = sales.filter(F.col("backoffice_status").isNull()
                        | (F.col("backoffice_status") == PENDING_LOAD)).select(
        "id", "message_id", "agente", "created_at")
    ranked = with_position(rows, [F.col("created_at"), F.col("id")])
    return ranked.select("position", "id", "message_id", "agente", "created_at")


def catalog_listing(catalog: DataFrame, active_only: bool = False) -> DataFrame:
    """Plans and handsets by type and name (code-point order), optionally active ones only."""
    rows = catalog.filter(F.col("active")) if active_only else catalog
    ranked = with_position(rows.select("id", "item_type", "name", "price", "active"),
                           [F.col("item_type"), F.col("name"), F.col("id")])
    return ranked.select("position", "id", "item_type", "name", "price", "active")
