"""Composite jobs: the coordinator dashboard and the replay of a period's command log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.times import DEFAULT_TZ, utc
from leadflow.operators import agent_state as ast
from leadflow.operators import agents as ag
from leadflow.operators import allocation as al
from leadflow.operators import backoffice as bo
from leadflow.operators import lifecycle as lc
from leadflow.operators import records as rc
from leadflow.operators import reports as rp
from leadflow.operators import worklists as wl
from leadflow.operators.merge import overlay
from leadflow.sources.tables import materialize, read_table, save_snapshot

DOMAIN = "@ventas.example"
#: Lead columns that replayed commands change after the upserts.
REPLAYED = sorted({"agente", "agente_original", "fecha_asignacion", "seguimiento_tomado_por", "seguimiento_tomado_en",
                   *lc.RELEASE_COLUMNS, *lc.CLOSE_COLUMNS, *lc.STATUS_COLUMNS})


def _panel(df: DataFrame, name: str, key: str, position: str | None = None) -> DataFrame:
    pos = F.col(position).cast("long") if position else F.lit(None).cast("long")
    return df.select(F.lit(name).alias("panel"), pos.alias("position"), F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("detail"))


def coordinator_dashboard(spark: SparkSession, tables: str, as_of: datetime | None = None,
                          tz: str = DEFAULT_TZ) -> DataFrame:
    """Every panel of the coordinator dashboard from one snapshot and one time, in long form.

    Rows are (panel, position, key, detail JSON): the agent board, today's
    follow-ups, stuck leads, pending back office, the eight counts with
    conversion, and today's sales breakdown.
    """
    at = utc(as_of)
    leads, sales = read_table(spark, tables, "leads"), read_table(spark, tables, "ventas")
    agents = read_table(spark, tables, "agents")
    kpis = rp.daily_kpis(leads, sales, at, tz)
    counts = kpis.crossJoin(F.broadcast(rp.conversion_rate(kpis).select("conversion")))
    breakdown = rp.sales_breakdown(sales, leads, at, tz).withColumn(
        "_key", F.concat_ws(":", "dimension", "value"))
    return (_panel(ag.agent_board(agents, leads, at), "agent_board", "email", "position")
            .unionByName(_panel(wl.followups_today(leads, at, tz), "followups_today", "message_id", "position"))
            .unionByName(_panel(wl.stuck_leads(leads, at), "stuck_leads", "message_id", "position"))
            .unionByName(_panel(wl.backoffice_pending(sales), "backoffice_pending", "id", "position"))
            .unionByName(_panel(counts.withColumn("_key", F.lit("today")), "counts", "_key"))
            .unionByName(_panel(breakdown, "sales_breakdown", "_key")))


def command_log_replay(spark: SparkSession, tables: str, as_of: datetime | None = None) -> DataFrame:
    """Apply a period's commands to leads, sales and agents as one batch, then allocate once.

    Order: agent events (presence, state, profiles); request records (lead,
    sale and agent upserts); lead actions (manual leads, assignments, pulls,
    releases, rescues, duplicate closures); call outcomes with the sales they
    carry; back-office commands; finally auto-assignment at `as_of`.  Each
    kind is applied in seq order over the state the previous step left.
    Steps after the upserts pass on only the lead columns that they use; the
    others join them again, by row, in the table that is written at the end.
    Returns the count of commands per (source, kind, outcome).
    """
    at = utc(as_of)
    leads, sales = read_table(spark, tables, "leads"), read_table(spark, tables, "ventas")
    agents = read_table(spark, tables, "agents")
    events = read_table(spark, tables, "agent_events")
    actions = read_table(spark, tables, "lead_actions")
    records = read_table(spark, tables, "api_records")
    outcomes = []

    def note(df: DataFrame, source: str, kind, outcome) -> None:
        outcomes.append(df.select(F.lit(source).alias("source"), kind.alias("kind"), outcome.alias("outcome")))

    agents = ast.apply_heartbeats(agents, events, DOMAIN)
    st_out, st_changes = ast.set_agent_status(agents, leads, events)
    agents = ast.update_agent_profiles(ast.apply_status_changes(agents, st_changes), events)
    agents = materialize(spark, agents, "replay_agents")
    note(st_out, "agent_events", F.col("kind"), F.col("outcome"))

    validated = rc.validate_records(records)
    note(validated, "api_records", F.col("kind"), F.when(F.col("valid"), "valid").otherwise("rejected"))
    leads = rc.upsert_leads(leads, rc.typed_records(records, rc.LEAD_KIND), at)
    sales = materialize(spark, rc.upsert_sales(sales, rc.typed_records(records, rc.SALE_KIND), at), "replay_sales_0")
    agents = materialize(spark, rc.upsert_agents(agents, rc.typed_records(records, rc.AGENT_KIND), at),
                         "replay_agents_0")
    whole = materialize(spark, leads.withColumn("_row", F.monotonically_increasing_id()), "replay_leads_0")

    kind = F.col("kind")
    o, rows = lc.open_manual_leads(whole, actions.filter(kind == "open_manual"))
    note(o, "lead_actions", F.lit("open_manual"), F.col("outcome"))
    rows = materialize(spark, rows.withColumn("_row", -1 - F.monotonically_increasing_id()), "replay_manual_leads")
    whole = whole.unionByName(rows)
    leads = whole.select("_row", "message_id", "fecha_gmail", *REPLAYED)
    o, changes, stamps = al.apply_assignments(leads, actions.filter(kind.isin("assign", "assign_followup",
                                                                              "take_followup")))
    note(o, "lead_actions", F.col("kind"), F.col("outcome"))
    leads = al.apply_assignment_changes(leads, changes)
    agents = materialize(spark, al.stamp_agents(agents, stamps.select("email", "last_assigned"), ["last_assigned"]),
                         "replay_agents_1")
    leads = materialize(spark, leads, "replay_leads_2")
    taken = al.take_leads(leads, agents, actions.filter(kind == "take"))
    taken = materialize(spark, taken, "replay_taken")
    note(taken, "lead_actions", F.lit("take"), F.col("outcome"))
    leads = al.apply_lead_assignments(
        leads, taken.filter(F.col("outcome") == al.TAKEN).select("message_id", F.col("actor").alias("agente"),
                                                                "event_ts"), F.col("event_ts"))
    rel_out, rel_changes = lc.release_leads(leads, agents, actions.filter(kind == "release"))
    note(rel_out, "lead_actions", F.lit("release"), F.col("outcome"))
    leads = materialize(spark, lc.apply_changes(leads, rel_changes, lc.RELEASE_COLUMNS), "replay_leads_r")
    res_out, res_changes, offline = lc.rescue_leads(leads, actions.filter(kind.isin("rescue_one", "rescue_all",
                                                                                   "rescue_offline")))
    note(res_out, "lead_actions", F.col("kind"), F.when(F.col("requeued") > 0, "requeued").otherwise("none"))
    leads = lc.apply_changes(leads, res_changes, lc.RELEASE_COLUMNS)
    agents = materialize(spark, overlay(agents, offline, "email", ["estado", "updated_at"]), "replay_agents_2")
    dup_out, dup_changes = lc.close_duplicates(leads, actions.filter(kind == "close_duplicate"))
    note(dup_out, "lead_actions", F.lit("close_duplicate"), F.when(F.col("closed"), "closed").otherwise("no_lead"))
    leads = materialize(spark, lc.apply_changes(leads, dup_changes, lc.CLOSE_COLUMNS), "replay_leads_3")

    updates = read_table(spark, tables, "lead_updates")
    steps = materialize(spark, lc.status_steps(leads, updates), "replay_steps")
    _, st = lc.apply_status_updates(leads, updates)
    note(steps, "lead_updates", F.lit("status"), F.when(F.col("found"), "applied").otherwise("not_found"))
    leads = lc.apply_changes(leads, st, lc.STATUS_COLUMNS)
    derived = bo.derived_sale_records(bo.derive_sales(steps))
    reg = bo.register_sales(sales, derived)
    note(reg, "lead_updates", F.lit("sale"), F.col("outcome"))
    sales = materialize(spark, sales.unionByName(bo.accepted_sale_rows(derived, reg)), "replay_sales")

    cmds = read_table(spark, tables, "sale_actions")
    events_bo = bo.review_events(cmds).unionByName(bo.patch_events(cmds)).unionByName(bo.comment_events(sales, cmds))
    _, sales = bo.apply_sale_events(sales, events_bo)
    note(cmds, "sale_actions", F.col("kind"), F.lit("applied"))

    leads = materialize(spark, leads, "replay_leads_4")
    pairs = materialize(spark, al.assign_leads(leads, agents, at), "replay_pairs")
    leads = al.apply_lead_assignments(leads, pairs.select("message_id", "agente"), at)
    note(pairs, "allocation", F.lit("auto_assign"), F.lit("assigned"))
    save_snapshot(spark, overlay(whole, leads, "_row", REPLAYED).drop("_row"), "leads")
    save_snapshot(spark, sales, "ventas")
    save_snapshot(spark, agents, "agents")
    out = outcomes[0]
    for o in outcomes[1:]:
        out = out.unionByName(o)
    return out.groupBy("source", "kind", "outcome").agg(F.count(F.lit(1)).alias("commands"))
