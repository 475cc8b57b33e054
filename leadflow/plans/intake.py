"""Intake jobs: mail parsing, message-key ingestion, the whole mail intake, and its audit rows.

Jobs that change tables write each new table to a new snapshot folder under
the shared checkpoint folder and return their outcome rows, read back from
the written files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.times import utc
from leadflow.operators import allocation, dedup, intake
from leadflow.operators.audit import SYSTEM, audit_rows
from leadflow.plans.audit import append_audit
from leadflow.plans.allocation import run_assignment
from leadflow.sources import mail as mail_source
from leadflow.sources.tables import append_rows, materialize, read_table, save_snapshot


def parse_lead_messages(spark: SparkSession, tables: str, as_of: datetime | None = None) -> DataFrame:
    """Lead records parsed from polled `key=value` mail bodies."""
    return mail_source.parse_lead_messages(read_table(spark, tables, "mail_messages"), utc(as_of))


def recover_lead_fields(spark: SparkSession, tables: str, as_of: datetime | None = None) -> DataFrame:
    """Name, phone and plan of each mail lead, missing ones recovered from labelled lines."""
    parsed = mail_source.parse_and_recover(read_table(spark, tables, "mail_messages"), utc(as_of))
    return parsed.select("message_id", "nombre", "linea", "plan")


def ingest(spark: SparkSession, tables: str, as_of: datetime | None = None):
    """(outcomes, stored leads, inserted leads) of message-key ingestion, materialized."""
    leads = read_table(spark, tables, "leads")
    outcomes, inserted = intake.ingest_leads(leads, read_table(spark, tables, "mail_messages"), utc(as_of))
    inserted = materialize(spark, inserted, "inserted_leads")
    return materialize(spark, outcomes, "intake_outcomes"), leads, inserted


def ingest_leads(spark: SparkSession, tables: str, as_of: datetime | None = None,
                 target: str | None = None) -> DataFrame:
    """Store each mail's lead once by message key; every other arrival is a duplicate.

    Only the inserted leads are written (appended to `target` when given).
    """
    outcomes, _, inserted = ingest(spark, tables, as_of)
    append_rows(spark, inserted, "leads", target)
    return outcomes


def _phone_warnings(leads: DataFrame, inserted: DataFrame, outcomes: DataFrame) -> DataFrame:
    repeats = dedup.repeated_new_leads(leads, inserted).select(F.col("message_id").alias("_w"))
    return (outcomes.join(repeats, F.col("message_id") == F.col("_w"), "left")
            .select("mail_id", "received_at", "message_id", "outcome",
                    F.when(F.col("outcome") == intake.INSERTED, F.col("_w").isNotNull())
                    .alias("phone_warning")))


def intake_audit_rows(warned: DataFrame) -> DataFrame:
    """Audit rows of intake: one per duplicate arrival, one per insert, one per phone warning."""
    base = warned.select("received_at", "message_id", "outcome", "phone_warning")
    dup = audit_rows(base.filter(F.col("outcome") == intake.DUPLICATE), F.col("received_at"), F.lit(SYSTEM),
                     F.lit("ingestion_duplicate"), F.col("message_id"),
                     F.format_string("message %s already stored", F.col("message_id")))
    ok = audit_rows(base.filter(F.col("outcome") == intake.INSERTED), F.col("received_at"), F.lit(SYSTEM),
                    F.lit("ingestion_success"), F.col("message_id"), F.lit("lead stored as NUEVO"))
    warn = audit_rows(base.filter(F.col("phone_warning")), F.col("received_at"), F.lit(SYSTEM),
                      F.lit("ingestion_warning"), F.col("message_id"),
                      F.lit("same phone stored within 24 hours"))
    return dup.unionByName(ok).unionByName(warn)


def audit_events(spark: SparkSession, tables: str, as_of: datetime | None = None) -> DataFrame:
    """Audit rows of the mail intake, appended after the stored audit log."""
    outcomes, leads, inserted = ingest(spark, tables, as_of)
    rows = materialize(spark, intake_audit_rows(_phone_warnings(leads, inserted, outcomes)), "intake_audit")
    append_audit(spark, tables, rows)
    return rows


def mail_intake(spark: SparkSession, tables: str, as_of: datetime | None = None) -> DataFrame:
    """Whole intake: parse, store each key once, warn on phone repeats, auto-assign, audit."""
    at = utc(as_of)
    outcomes, leads, inserted = ingest(spark, tables, at)
    new_leads = leads.unionByName(inserted)
    warned = materialize(spark, _phone_warnings(leads, inserted, outcomes), "intake_warned")
    agents = read_table(spark, tables, "agents")
    pairs, assigned_leads, new_agents, assign_audit = run_assignment(spark, new_leads, agents, at)
    rows = intake_audit_rows(warned).unionByName(assign_audit)
    save_snapshot(spark, assigned_leads, "leads")
    save_snapshot(spark, new_agents, "agents")
    append_audit(spark, tables, rows)
    owners = pairs.select(F.col("message_id").alias("_p"), F.col("agente"))
    out = warned.join(owners, (F.col("message_id") == F.col("_p")) & (F.col("outcome") == intake.INSERTED),
                      "left")
    return out.select("mail_id", "received_at", "message_id", "outcome", "phone_warning", "agente")
