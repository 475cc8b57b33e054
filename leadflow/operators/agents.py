"""Agent views: workload, eligibility for allocation, boards and rosters.

Open leads are counted once with a partial (map-side) aggregate on the
owner, so an agent holding a large share of all leads costs one row per
task before the shuffle, and then joined to the agent dimension.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import strip_ws
from leadflow.functions.times import (
    DEFAULT_TZ, MICROS_PER_SECOND, day_bounds, micros_between, rounded_seconds, ts_lit,
)
from leadflow.operators.ordering import with_position
from leadflow.operators.worklists import FOLLOW_UP, NEW, OPEN

PRESENCE_SECONDS = 90
BACK_OFFICE_ROLES = ("COORD", "ADMIN")


def open_counts(leads: DataFrame) -> DataFrame:
    """(agente, open_leads): leads in state exactly 'ASIGNADO' per owner."""
    return (leads.filter((F.col("estado") == OPEN) & F.col("agente").isNotNull())
            .groupBy("agente").agg(F.count(F.lit(1)).alias("open_leads")))


def agent_workload(agents: DataFrame, leads: DataFrame) -> DataFrame:
    """Every agent with its open leads (0 when none) and room left (may be negative)."""
    counts = open_counts(leads)
    joined = agents.join(counts, agents["email"] == counts["agente"], "left")
    open_n = F.coalesce(F.col("open_leads"), F.lit(0)).cast("long")
    return joined.select(agents["*"], open_n.alias("open_leads"),
                         (F.col("max_leads").cast("long") - open_n).alias("room"))


def eligible_agents(agents: DataFrame, leads: DataFrame, as_of: datetime,
                    seconds: int = PRESENCE_SECONDS, variants=("assign", "list")) -> DataFrame:
    """Active agents seen recently and under capacity.

    Variant 'assign' (allocation) accepts an agent seen exactly `seconds`
    ago; variant 'list' (the coordinator's list) does not.
    """
    work = agent_workload(agents, leads)
    seen_us = micros_between(F.col("last_seen"), ts_lit(as_of))
    limit = seconds * MICROS_PER_SECOND
    base = work.filter((F.col("estado") == "ACTIVO") & F.col("last_seen").isNotNull()
                       & (F.col("open_leads") < F.col("max_leads")))
    parts = []
    for variant in variants:
        recent = seen_us <= limit if variant == "assign" else seen_us < limit
        parts.append(base.filter(recent).select(F.lit(variant).alias("variant"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def agent_board(agents: DataFrame, leads: DataFrame, as_of: datetime) -> DataFrame:
    """The coordinator's agent board, by state then last seen (NULL first), both descending."""
    now = ts_lit(as_of)
    work = agent_workload(agents, leads).select(
        "email", "estado", "max_leads", "open_leads", "last_seen",
        rounded_seconds(F.col("last_seen"), now).alias("last_seen_ago_sec"),
        rounded_seconds(F.col("last_assigned"), now).alias("last_assigned_ago_sec"))
    ranked = with_position(work, [F.col("estado").desc(), F.col("last_seen").desc_nulls_first(),
                                  F.col("email")])
    return ranked.select("position", "email", "estado", "max_leads", "open_leads",
                         "last_seen_ago_sec", "last_assigned_ago_sec")


def user_roster(agents: DataFrame, as_of: datetime) -> DataFrame:
    """Agents by role descending (NULL first), then email; seconds since seen and a connected flag."""
    seen = rounded_seconds(F.col("last_seen"), ts_lit(as_of))
    rows = agents.select("email", "role", "estado", "max_leads", seen.alias("seen_ago_sec"))
    ranked = with_position(rows, [F.col("role").desc_nulls_first(), F.col("email")])
    return ranked.select("position", "email", "role", "estado", "max_leads", "seen_ago_sec",
                         F.coalesce(F.col("seen_ago_sec") < PRESENCE_SECONDS, F.lit(False))
                         .alias("connected"))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def normalized_email(col):
    return F.lower(strip_ws(col))


def screen_agents(agents: DataFrame, domain: str) -> DataFrame:
    """Normalized email, whether it is in the allowed domain, and whether the role is back office."""
    dom = domain.strip().lower()
    norm = normalized_email(F.col("email"))
    return agents.select("email", norm.alias("email_norm"),
                         F.coalesce(norm.endswith(dom), F.lit(False)).alias("in_domain"),
                         F.coalesce(F.col("role").isin(*BACK_OFFICE_ROLES), F.lit(False))
                         .alias("back_office"))


def agent_stats(agents: DataFrame, leads: DataFrame, sales: DataFrame, as_of: datetime,
                tz: str = DEFAULT_TZ) -> DataFrame:
    """Per agent: global queue, own open leads, breaches, own follow-ups today or undated, own sales today."""
    start, end = day_bounds(as_of, tz)
    now = ts_lit(as_of)
    m = 60 * MICROS_PER_SECOND
    glob = leads.filter(F.col("estado") == NEW).agg(
        F.count_if((F.col("estado") == NEW) & F.col("agente").isNull()).alias("queue"),
        F.count_if((F.col("estado") == NEW) & (F.col("created_at") >= ts_lit(start))
                   & (micros_between(F.col("created_at"), now) > 5 * m)).alias("new_breaches"))
    own = leads.filter(F.col("agente").isNotNull() & F.col("estado").isin(OPEN, FOLLOW_UP)).groupBy("agente").agg(
        F.count_if(F.col("estado") == OPEN).alias("open_leads"),
        F.count_if((F.col("estado") == OPEN) & (F.col("updated_at") >= ts_lit(start))
                   & (micros_between(F.col("updated_at"), now) > 15 * m)).alias("idle"),
        F.count_if((F.col("estado") == FOLLOW_UP) & (
            F.col("rellamar_en").isNull()
            | ((F.col("rellamar_en") >= ts_lit(start)) & (F.col("rellamar_en") < ts_lit(end))))
        ).alias("followups"))
    sold = (sales.filter((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end))
                         & F.col("agente").isNotNull())
            .groupBy(F.col("agente").alias("s_agente")).agg(F.count(F.lit(1)).alias("sales_today")))
    joined = (agents.select("email")
              .join(own, F.col("email") == F.col("agente"), "left")
              .join(sold, F.col("email") == F.col("s_agente"), "left")
              .crossJoin(F.broadcast(glob)))
    return joined.select("email", F.col("queue").cast("long").alias("queue"),
                         _zero("open_leads").alias("open_leads"),
                         (F.col("new_breaches") + _zero("idle")).cast("long").alias("breaches"),
                         _zero("followups").alias("followups"), _zero("sales_today").alias("sales_today"))


def agent_snapshot(agents: DataFrame, leads: DataFrame, as_of: datetime,
                   tz: str = DEFAULT_TZ, variants=("portal", "seller")) -> DataFrame:
    """Start-up view of the agent screens: ordered open leads plus queue and breach counts."""
    start, _ = day_bounds(as_of, tz)
    now = ts_lit(as_of)
    m = 60 * MICROS_PER_SECOND
    is_new = F.col("estado") == NEW
    since = F.col("created_at") >= ts_lit(start)
    age = micros_between(F.col("created_at"), now)
    glob = leads.filter(is_new).agg(
        F.count_if(is_new).alias("portal_queue"),
        F.count_if(is_new & since & (age > 15 * m)).alias("portal_breaches"),
        F.count_if(is_new & F.col("agente").isNull() & since).alias("seller_queue"),
        F.count_if(is_new & F.col("agente").isNull() & since & (age > 5 * m)).alias("seller_breaches"))
    lists = (leads.filter((F.col("estado") == OPEN) & F.col("agente").isNotNull())
             .groupBy("agente").agg(F.sort_array(F.collect_list(F.struct(
                 F.col("fecha_asignacion").isNull().alias("undated"), F.col("fecha_asignacion"),
                 F.col("message_id")))).alias("items")))
    base = (agents.select("email", "estado", "role")
            .join(lists, F.col("email") == F.col("agente"), "left")
            .crossJoin(F.broadcast(glob)))
    ids = F.coalesce(F.transform("items", lambda x: x["message_id"]),
                     F.array().cast("array<string>"))
    parts = []
    for v in variants:
        portal = v == "portal"
        parts.append(base.select(
            F.lit(v).alias("variant"), "email", ids.alias("open_leads"),
            F.col(f"{v}_queue").cast("long").alias("queue"),
            F.col(f"{v}_breaches").cast("long").alias("breaches"),
            (F.col("estado") if portal else F.lit(None).cast("string")).alias("estado"),
            (F.coalesce(F.col("role").isin(*BACK_OFFICE_ROLES), F.lit(False)) if portal
             else F.lit(None).cast("boolean")).alias("back_office")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
