"""Aggregate reports: the daily queue view, queue sizes and the dashboard counts.

Each report is one pass of conditional aggregates per table (a partial
aggregate per task, then a tiny final merge), instead of one query per
count; one-row results are combined with a broadcast cross join, whose size
is fixed at one row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.times import DEFAULT_TZ, MICROS_PER_SECOND, day_bounds, local_date, micros_between, ts_lit
from leadflow.operators.worklists import CLOSED, FOLLOW_UP, NEW, OPEN, PENDING_LOAD

FOLLOW_UP_OUTCOME = "Seguimiento"
SOLD_OUTCOMES = ("Venta", "VENTA")
NO_AGENT, NO_PRODUCT = "Sin agente", "Sin producto"


def daily_queue(leads: DataFrame, tz: str = DEFAULT_TZ, sale_values=("VENTA",)) -> DataFrame:
    """Per local creation day, newest first: totals and current-state counts.

    `ventas` counts outcomes exactly in `sale_values` (by default only
    'VENTA', so 'Venta' is not counted, as in the reporting view).
    """
    return (leads.groupBy(local_date(F.col("created_at"), tz).alias("dia"))
            .agg(F.count(F.lit(1)).alias("total_leads"),
                 F.count_if((F.col("estado") == NEW) & F.col("agente").isNull()).alias("sin_asignar"),
                 F.count_if(F.col("estado") == OPEN).alias("asignados"),
                 F.count_if(F.col("estado") == FOLLOW_UP).alias("seguimiento"),
                 F.count_if(F.col("resultado").isin(*sale_values)).alias("ventas"))
            .orderBy(F.col("dia").desc()))


def queue_depth(leads: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Queue size under the dashboard, portal, seller and agent definitions."""
    start, end = day_bounds(as_of, tz)
    is_new = F.col("estado") == NEW
    since = F.col("created_at") >= ts_lit(start)
    counts = leads.filter(is_new).agg(
        F.count_if(is_new & since & (F.col("created_at") < ts_lit(end))).alias("dashboard"),
        F.count_if(is_new).alias("portal"),
        F.count_if(is_new & F.col("agente").isNull() & since).alias("seller"),
        F.count_if(is_new & F.col("agente").isNull()).alias("agent"))
    return counts.select(F.expr(
        "stack(4, 'dashboard', dashboard, 'portal', portal, 'seller', seller, 'agent', agent) "
        "AS (rule, queue)")).select("rule", F.col("queue").cast("long"))


def flag_followup_sales(sales: DataFrame, leads: DataFrame) -> DataFrame:
    """Each sale with `is_seguimiento`: its lead's outcome is exactly 'Seguimiento'.

    Sales without a key skip the join (they are never flagged), so a large
    share of NULL keys does not pile into one join partition.
    """
    won = (leads.filter(F.col("resultado") == FOLLOW_UP_OUTCOME)
           .select(F.col("message_id").alias("_won_key")).distinct())
    keyed = sales.filter(F.col("message_id").isNotNull())
    joined = keyed.join(won, keyed["message_id"] == won["_won_key"], "left")
    flagged = joined.select(keyed["*"], F.col("_won_key").isNotNull().alias("is_seguimiento"))
    unkeyed = sales.filter(F.col("message_id").isNull()).withColumn("is_seguimiento", F.lit(False))
    return flagged.unionByName(unkeyed)


def _today(col: str, start, end):
    return (F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end))


def daily_kpis(leads: DataFrame, sales: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ,
               sla_min: int = 5) -> DataFrame:
    """The coordinator's eight counts for the local day of `as_of`."""
    start, end = day_bounds(as_of, tz)
    now = ts_lit(as_of)
    created_today = _today("created_at", start, end)
    lead_counts = leads.filter(F.col("estado").isin(NEW, CLOSED, FOLLOW_UP)).agg(
        F.count_if((F.col("estado") == NEW) & created_today).alias("queue_new"),
        F.count_if((F.col("estado") == CLOSED) & _today("updated_at", start, end)
                   & (F.col("resultado").isNull() | ~F.col("resultado").isin(*SOLD_OUTCOMES)))
        .alias("no_sales_today"),
        F.count_if((F.col("estado") == NEW) & created_today
                   & (micros_between(F.col("created_at"), now) > sla_min * 60 * MICROS_PER_SECOND))
        .alias("sla_breached"),
        F.count_if((F.col("estado") == FOLLOW_UP) & _today("rellamar_en", start, end))
        .alias("followups_today"))
    todays = flag_followup_sales(sales.filter(created_today), leads)
    sale_counts = todays.agg(
        F.count(F.lit(1)).alias("sales_today"),
        F.count_if(F.col("is_seguimiento")).alias("followup_sales_today"),
        F.count_if(F.col("backoffice_status").isNull()
                   | (F.col("backoffice_status") == PENDING_LOAD)).alias("pending_backoffice"))
    approved = sales.filter((F.col("backoffice_status") == "OK") & _today("backoffice_at", start, end)) \
        .agg(F.count(F.lit(1)).alias("approved_today"))
    one = lead_counts.crossJoin(F.broadcast(sale_counts)).crossJoin(F.broadcast(approved))
    cols = ["queue_new", "sales_today", "followup_sales_today", "approved_today", "no_sales_today",
            "sla_breached", "followups_today", "pending_backoffice"]
    return one.select(*[F.col(c).cast("long").alias(c) for c in cols])


def conversion_rate(kpis: DataFrame) -> DataFrame:
    """100 x sales / (sales + no-sales) to one decimal, exact halves to even; 0 when both are 0.

    Integer arithmetic on tenths keeps the rounding exact: 1 sale and 15
    no-sales give 6.25, which rounds to 6.2.
    """
    s, n = F.col("sales_today"), F.col("no_sales_today")
    d = s + n
    num = s * 1000
    q = F.when(d > 0, F.floor(num / d)).cast("long")
    r = num - q * d
    up = F.when(2 * r > d, 1).when((2 * r == d) & (q % 2 == 1), 1).otherwise(0)
    tenths = F.when(d > 0, q + up).otherwise(F.lit(0))
    return kpis.select(s.alias("sales"), n.alias("no_sales"),
                       (tenths.cast("double") / 10.0).alias("conversion"))


def sales_breakdown(sales: DataFrame, leads: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's sales by agent and by product (as stored), in total and won on follow-up."""
    start, end = day_bounds(as_of, tz)
    todays = flag_followup_sales(sales.filter(_today("created_at", start, end)), leads)
    agent = F.when(F.col("agente").isNull() | (F.col("agente") == ""), NO_AGENT).otherwise(F.col("agente"))
    product = F.when(F.col("producto").isNull() | (F.col("producto") == ""), NO_PRODUCT) \
        .otherwise(F.col("producto"))
    rows = todays.select(F.explode(F.array(
        F.struct(F.lit("agente").alias("dimension"), agent.alias("value")),
        F.struct(F.lit("producto").alias("dimension"), product.alias("value")))).alias("d"),
        "is_seguimiento")
    return (rows.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count_if(F.col("is_seguimiento")).alias("followup_sales")))


def lead_funnel(leads: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local creation day and origin: leads received, ever assigned, in follow-up, sold, closed,
    and the mean minutes from creation to assignment over assigned leads.

    Sold counts outcomes 'Venta' or 'VENTA' and the sold state; an empty or
    NULL origin is reported as ''.
    """
    wait = F.when(F.col("fecha_asignacion").isNotNull(),
                  (F.unix_micros("fecha_asignacion") - F.unix_micros("created_at")) / F.lit(60_000_000.0))
    sold = F.col("resultado").isin(*SOLD_OUTCOMES) | (F.col("estado") == "Venta")
    return (leads.groupBy(local_date(F.col("created_at"), tz).alias("dia"),
                          F.coalesce(F.col("origen"), F.lit("")).alias("origen"))
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count_if(F.col("agente_original").isNotNull() | F.col("fecha_asignacion").isNotNull())
                 .alias("assigned"),
                 F.count_if(F.col("estado") == FOLLOW_UP).alias("followups"),
                 F.count_if(sold).alias("sold"),
                 F.count_if(F.col("estado") == CLOSED).alias("closed"),
                 F.avg(wait).alias("mean_minutes_to_assign")))


def agent_activity(actions: DataFrame, updates: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per acting agent and local day: lead commands by kind and call outcomes by resulting state.

    One long table of (agent, day, kind) events from both command feeds,
    counted with one partial aggregate.
    """
    a = actions.select(F.col("actor").alias("agente"), local_date(F.col("event_ts"), tz).alias("dia"),
                       F.col("kind").alias("activity"))
    u = updates.filter(F.col("actor").isNotNull()).select(
        F.col("actor").alias("agente"), local_date(F.col("event_ts"), tz).alias("dia"),
        F.concat(F.lit("outcome:"), F.col("estado")).alias("activity"))
    return (a.unionByName(u).groupBy("agente", "dia", "activity")
            .agg(F.count(F.lit(1)).alias("events")))


def release_reasons(actions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Releases and rescues per affected agent, local week (Monday) and reason.

    Releases count for the requesting agent; rescues of one agent's leads for
    that agent; a single-lead rescue for the coordinator.  A NULL or empty
    reason is reported as ''.
    """
    rel = actions.filter(F.col("kind").isin("release", "rescue_one", "rescue_all", "rescue_offline"))
    agent = F.when(F.col("kind").isin("rescue_all", "rescue_offline"), F.col("agent_email")).otherwise(F.col("actor"))
    day = local_date(F.col("event_ts"), tz)
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    return (rel.select(agent.alias("agente"), week.alias("semana"), "kind",
                       F.coalesce(F.col("motivo"), F.lit("")).alias("motivo"))
            .groupBy("agente", "semana", "kind", "motivo").agg(F.count(F.lit(1)).alias("commands")))
