"""Structured Streaming jobs over the stored tables read as file streams.

Every job is checkpointed, so a stop and restart resumes where it left off.
Jobs whose result depends on order (store each key once; phone repeats;
the sale guard; presence spans) keep their state as per-batch delta logs
written from `foreachBatch` (see `state.BatchLog`): a batch writes only its
new rows and the rows it recomputed, for the keys it touches, and readers
take the newest version of each key.  Late rows are placed by their own time, never
dropped, so the final result equals the batch job over the whole table
whatever the micro-batch split.

Each `stream_*` function runs the stream until all available input is
processed (`availableNow`) and returns the result as a DataFrame; pass
`state_root` to keep checkpoint and state across runs.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow import schemas
from leadflow.functions.times import DEFAULT_TZ, day_bounds, minus_seconds, plus_seconds, ts_lit, utc
from leadflow.operators import allocation as al
from leadflow.operators import agent_state as ast
from leadflow.operators import dedup, intake
from leadflow.operators import lifecycle as lc
from leadflow.operators.agents import normalized_email
from leadflow.session import snapshot_path
from leadflow.sources.tables import materialize, read_table, table_path
from leadflow.streaming.state import BatchLog, Versioned, latest

PRESENCE_GAP_SECONDS = 90
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
#: Rows of mixed feeds travel as JSON, whose times would otherwise lose their microseconds.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of one table: every file under `source`/<name>.parquet when that is
    a folder (new files are picked up as they land), else the file `<name>.parquet` in `source`."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(source, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


def _run(stream: DataFrame, root: str, name: str, handler) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{root}/{name}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _root(spark: SparkSession, state_root: str | None, name: str) -> str:
    return (state_root or snapshot_path(spark, name)).rstrip("/")


# --- R1: mail intake ------------------------------------------------------------------------

OUTCOME_SCHEMA = "mail_id string, received_at timestamp, message_id string, outcome string, _batch long"


def stream_leads(spark: SparkSession, tables: str, as_of: datetime | None = None, state_root: str | None = None,
                 source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous mail intake storing each message key once; returns every arrival's outcome."""
    at = utc(as_of)
    root = _root(spark, state_root, "stream_leads")
    stored = read_table(spark, tables, "leads")
    inserted_log = BatchLog(spark, root, "inserted", schemas.LEADS)
    log = BatchLog(spark, root, "outcomes", OUTCOME_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = stored.unionByName(inserted_log.before(batch_id).drop("_batch"))
        seen = log.before(batch_id).select(F.col("mail_id").alias("_sm"), F.col("received_at").alias("_sr"))
        fresh = batch.join(seen, (F.col("id") == F.col("_sm")) & (F.col("received_at") == F.col("_sr")),
                           "left_anti")
        outcomes, inserted = intake.ingest_leads(before, fresh, at)
        inserted_log.write(batch_id, inserted)
        log.write(batch_id, outcomes.withColumn("_batch", F.lit(batch_id).cast("long")))

    _run(table_stream(spark, source or tables, "mail_messages", max_files_per_trigger), root, "mail", handle)
    return log.read().drop("_batch")


def stream_leads_table(spark: SparkSession, tables: str, state_root: str) -> DataFrame:
    """The lead table a `stream_leads` run has built: the stored leads plus every inserted lead."""
    return read_table(spark, tables, "leads").unionByName(
        BatchLog(spark, state_root, "inserted", schemas.LEADS).read())


# --- R2: phone repeats ----------------------------------------------------------------------

KEYED_SCHEMA = "message_id string, phone_key string, matchable boolean, created_at timestamp"
FLAGS_SCHEMA = "message_id string, phone_key string, flagged boolean, match_count long"


def stream_phone_duplicates(spark: SparkSession, tables: str, hours: float = 24, normalize_stored: bool = False,
                            state_root: str | None = None, source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Phone repeats within `hours`, kept exact as leads arrive in any order."""
    root = _root(spark, state_root, "stream_phone_duplicates")
    span = hours * 3600
    keyed = BatchLog(spark, root, "keyed", KEYED_SCHEMA)
    flags = BatchLog(spark, root, "flags", FLAGS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev_keyed = keyed.before(batch_id).drop("_batch")
        new = dedup.add_phone_keys(batch.select("message_id", "linea", "created_at"), normalize_stored).select(
            "message_id", "phone_key", "matchable", "created_at")
        new = new.join(prev_keyed.select(F.col("message_id").alias("_old")), F.col("message_id") == F.col("_old"),
                       "left_anti").dropDuplicates(["message_id"])
        all_keyed = prev_keyed.unionByName(new)
        # Rows whose count may change: same key, from the earliest new row to 24 h after the latest.
        bounds = (new.filter(F.col("phone_key").isNotNull()).groupBy(F.col("phone_key").alias("_k"))
                  .agg(F.min("created_at").alias("_lo"), F.max("created_at").alias("_hi")))
        context = all_keyed.join(bounds, (F.col("phone_key") == F.col("_k"))
                                 & (F.col("created_at") > minus_seconds(F.col("_lo"), span))
                                 & (F.col("created_at") <= plus_seconds(F.col("_hi"), span)))
        rows = context.select(F.col("message_id").alias("rid"), "message_id", "phone_key", "matchable",
                              F.col("created_at").alias("ts"), "_lo", "_hi")
        counted = dedup.window_matches(rows, span).filter(
            (F.col("ts") >= F.col("_lo")) & (F.col("ts") <= plus_seconds(F.col("_hi"), span)))
        redone = counted.select("message_id", "phone_key", (F.col("match_count") > 0).alias("flagged"),
                                "match_count")
        unkeyed = new.filter(F.col("phone_key").isNull()).select(
            "message_id", "phone_key", F.lit(False).alias("flagged"), F.lit(0).cast("long").alias("match_count"))
        keyed.write(batch_id, new)
        flags.write(batch_id, redone.unionByName(unkeyed))

    _run(table_stream(spark, source or tables, "leads", max_files_per_trigger), root, "leads", handle)
    return latest(flags.everything(), "message_id")


# --- R3: repeat-sale guard ------------------------------------------------------------------

SALES_STATE_SCHEMA = "id string, agente string, cliente_telefono string, created_at timestamp"
DECISIONS_SCHEMA = "id string, accepted boolean"


def stream_sale_guard(spark: SparkSession, tables: str, seconds: float = 60, state_root: str | None = None,
                      source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The 60-second repeat-sale rule, kept exact as sales arrive in any order.

    A micro-batch re-decides only the (agent, phone key) groups it touches.
    """
    root = _root(spark, state_root, "stream_sale_guard")
    seen = BatchLog(spark, root, "sales", SALES_STATE_SCHEMA)
    decisions = BatchLog(spark, root, "decisions", DECISIONS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = seen.before(batch_id).drop("_batch")
        new = batch.select("id", "agente", "cliente_telefono", "created_at").join(
            prev.select(F.col("id").alias("_old")), F.col("id") == F.col("_old"), "left_anti").dropDuplicates(["id"])
        every = prev.unionByName(new)
        groups = (dedup.add_phone_keys(new, phone="cliente_telefono")
                  .select(F.col("agente").alias("_ga"), F.col("phone_key").alias("_gk")).distinct())
        keyed = dedup.add_phone_keys(every, phone="cliente_telefono")
        touched = keyed.join(groups, (F.col("agente") == F.col("_ga")) & (F.col("phone_key") == F.col("_gk")),
                             "left_semi").select("id", "agente", "cliente_telefono", "created_at")
        redone = dedup.suppress_repeat_sales(touched, seconds)
        fresh_loose = new.join(touched.select(F.col("id").alias("_t")), F.col("id") == F.col("_t"), "left_anti") \
            .select("id", F.lit(True).alias("accepted"))
        seen.write(batch_id, new)
        decisions.write(batch_id, redone.unionByName(fresh_loose))

    _run(table_stream(spark, source or tables, "ventas", max_files_per_trigger), root, "ventas", handle)
    return latest(decisions.everything(), "id")


# --- R4: presence spans ---------------------------------------------------------------------



def merge_spans(intervals: DataFrame, gap_seconds: float = PRESENCE_GAP_SECONDS) -> DataFrame:
    """Merge (email, span_start, last_beat, beats) intervals closer than or exactly `gap_seconds`."""
    order = Window.partitionBy("email").orderBy("span_start", "last_beat")
    prior = order.rowsBetween(Window.unboundedPreceding, -1)
    gap_us = int(gap_seconds * 1_000_000)
    flagged = intervals.withColumn("_reach", F.max(F.unix_micros("last_beat")).over(prior)).withColumn(
        "_new", (F.col("_reach").isNull() | (F.unix_micros("span_start") - F.col("_reach") > gap_us)).cast("int"))
    grouped = flagged.withColumn("_g", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("email", "_g").agg(F.min("span_start").alias("span_start"),
                                              F.max("last_beat").alias("last_beat"),
                                              F.sum("beats").alias("beats")).drop("_g")


SPAN_ROWS_SCHEMA = "email string, span_start timestamp, last_beat timestamp, beats long, deleted boolean"


def _current_spans(rows: DataFrame) -> DataFrame:
    """Live spans from a delta log of span rows: per (email, span_start) the newest row, unless deleted."""
    newest = latest(rows.withColumn("_key", F.struct("email", "span_start")), "_key")
    return newest.filter(~F.col("deleted")).select("email", "span_start", "last_beat", "beats")


def stream_presence(spark: SparkSession, tables: str, state_root: str | None = None, source: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Connected spans per agent from heartbeats; a span lasts until 90 s pass without one.

    A micro-batch re-merges only the spans its heartbeats can reach (within
    90 s), writes the merged spans and deletion marks for the spans they
    replace; spans out of reach are never read again.
    """
    root = _root(spark, state_root, "stream_presence")
    spans = BatchLog(spark, root, "spans", SPAN_ROWS_SCHEMA)
    seen = BatchLog(spark, root, "beats", "seq long")
    gap = PRESENCE_GAP_SECONDS

    def handle(batch: DataFrame, batch_id: int) -> None:
        beats = (batch.filter(F.col("kind").isin("touch", "init"))
                 .join(seen.before(batch_id).select(F.col("seq").alias("_s")), F.col("seq") == F.col("_s"),
                       "left_anti").dropDuplicates(["seq"]))
        new = beats.select(normalized_email(F.col("email")).alias("email"), F.col("event_ts").alias("span_start"),
                           F.col("event_ts").alias("last_beat"), F.lit(1).cast("long").alias("beats"))
        reach = new.groupBy(F.col("email").alias("_e")).agg(
            minus_seconds(F.min("span_start"), gap).alias("_lo"), plus_seconds(F.max("span_start"), gap).alias("_hi"))
        live = _current_spans(spans.before(batch_id))
        near = live.join(reach, (F.col("email") == F.col("_e")) & (F.col("last_beat") >= F.col("_lo"))
                         & (F.col("span_start") <= F.col("_hi"))).select("email", "span_start", "last_beat", "beats")
        # Spans a new beat actually touches, or that merge with them, are replaced by the merge result.
        merged = merge_spans(near.unionByName(new))
        removed = near.join(merged.select(F.col("email").alias("_me"), F.col("span_start").alias("_ms")),
                            (F.col("email") == F.col("_me")) & (F.col("span_start") == F.col("_ms")), "left_anti")
        spans.write(batch_id, merged.withColumn("deleted", F.lit(False)).unionByName(
            removed.withColumn("deleted", F.lit(True))))
        seen.write(batch_id, beats.select("seq"))

    _run(table_stream(spark, source or tables, "agent_events", max_files_per_trigger), root, "agent_events", handle)
    return _current_spans(spans.everything()).select(
        "email", "span_start", plus_seconds(F.col("last_beat"), gap).alias("span_end"), "beats")


# --- R6: SLA alerts -------------------------------------------------------------------------

#: What the alert rules read of a lead; of two rows in one batch, the one updated last counts.
LEAD_STATE = ["message_id", "updated_at", "estado", "fecha_asignacion", "created_at"]


def sla_alert_rows(leads: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ, stuck_min: int = 15,
                   queue_min: int = 5) -> DataFrame:
    """Alerts breaching at `as_of`: stuck open leads and queued leads of the day past the service level."""
    start, end = day_bounds(as_of, tz)
    now = ts_lit(as_of)
    stuck = leads.filter((F.col("estado") == lc.OPEN)
                         & (F.col("fecha_asignacion") < minus_seconds(now, stuck_min * 60))).select(
        F.lit("stuck").alias("rule"), "message_id",
        plus_seconds(F.col("fecha_asignacion"), stuck_min * 60).alias("alert_at"))
    queue = leads.filter((F.col("estado") == lc.NEW) & (F.col("created_at") >= ts_lit(start))
                         & (F.col("created_at") < ts_lit(end))
                         & (F.col("created_at") < minus_seconds(now, queue_min * 60))).select(
        F.lit("queue").alias("rule"), "message_id", plus_seconds(F.col("created_at"), queue_min * 60).alias("alert_at"))
    return stuck.unionByName(queue)


def stream_sla_alerts(spark: SparkSession, tables: str, as_of: datetime | None = None, tz: str = DEFAULT_TZ,
                      state_root: str | None = None, source: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stuck-lead and queue service-level alerts, each written once however often the stream restarts.

    What counts of each lead is kept, so a lead read before its limit alerts in a later run, once `as_of`
    has passed that limit, and one that has moved on by then does not. Returns all alerts written so far.
    """
    at = utc(as_of)
    root = _root(spark, state_root, "stream_sla_alerts")
    states = BatchLog(spark, root, "lead_states", T.StructType([schemas.LEADS[c] for c in LEAD_STATE]))
    alerts = BatchLog(spark, root, "alerts", "rule string, message_id string, alert_at timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        states.write(batch_id, batch.select(*LEAD_STATE))

    _run(table_stream(spark, source or tables, "leads", max_files_per_trigger), root, "leads", handle)
    # Alerts are kept by the time they were looked for: a repeated run writes the same rows again, and
    # one for an earlier time adds only what no other run has found.
    moment = (at - EPOCH) // timedelta(microseconds=1)
    due = sla_alert_rows(latest(states.everything(), "message_id"), at, tz).distinct()
    alerts.write(moment, due.join(alerts.besides(moment), ["rule", "message_id"], "left_anti"))
    return alerts.read()


# --- R5: allocation from mixed command streams ----------------------------------------------

ASSIGNMENT_SCHEMA = "batch_id long, message_id string, agente string, queue_position long"


def stream_assignment(spark: SparkSession, tables: str, as_of: datetime | None = None,
                      state_root: str | None = None, source: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Allocation after each micro-batch of agent events, new mail and status updates.

    Per batch: heartbeats and state changes update agents, new mail is
    ingested, status updates are applied, then auto-assignment runs once at
    the batch's latest event time, capped at `as_of` (the end of the period).
    """
    at = utc(as_of)
    root = _root(spark, state_root, "stream_assignment")
    src = source or tables
    leads = Versioned(spark, root, "leads", read_table(spark, tables, "leads"))
    agents = Versioned(spark, root, "agents", read_table(spark, tables, "agents"))
    log = BatchLog(spark, root, "assignments", ASSIGNMENT_SCHEMA)
    envelope = "_src string, _ts timestamp, _row string"

    def wrap(df: DataFrame, name: str, ts: str) -> DataFrame:
        return df.select(F.lit(name).alias("_src"), F.col(ts).alias("_ts"), F.to_json(F.struct("*"), EXACT_TIMES).alias("_row"))

    stream = (wrap(table_stream(spark, src, "agent_events", max_files_per_trigger), "agent_events", "event_ts")
              .unionByName(wrap(table_stream(spark, src, "mail_messages", max_files_per_trigger), "mail_messages",
                                "received_at"))
              .unionByName(wrap(table_stream(spark, src, "lead_updates", max_files_per_trigger), "lead_updates",
                                "event_ts")))

    def rows(batch: DataFrame, name: str) -> DataFrame:
        schema = schemas.TABLES[name]
        return (batch.filter(F.col("_src") == name).select(F.from_json("_row", schema, EXACT_TIMES).alias("r")).select("r.*"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Written once, as each of the steps below would read the feeds or ingest the mail again.
        batch = materialize(spark, batch, "assignment_batch")
        cur_leads, cur_agents = leads.before(batch_id), agents.before(batch_id)
        events = rows(batch, "agent_events")
        cur_agents = ast.apply_heartbeats(cur_agents, events, "@ventas.example")
        _, changes = ast.set_agent_status(cur_agents, cur_leads, events)
        cur_agents = materialize(spark, ast.apply_status_changes(cur_agents, changes), "assignment_agents")
        _, inserted = intake.ingest_leads(cur_leads, rows(batch, "mail_messages"), at)
        cur_leads = cur_leads.unionByName(inserted)
        _, status = lc.apply_status_updates(cur_leads, rows(batch, "lead_updates"))
        cur_leads = materialize(spark, lc.apply_changes(cur_leads, status, lc.STATUS_COLUMNS), "assignment_leads")
        last = batch.agg(F.unix_micros(F.max("_ts"))).first()[0]
        when = at if last is None else min(EPOCH + timedelta(microseconds=last), at)
        pairs = al.assign_leads(cur_leads, cur_agents, when)
        log.write(batch_id, pairs.select(F.lit(batch_id).cast("long").alias("batch_id"), "message_id", "agente",
                                         "queue_position"))
        done = log.read().filter(F.col("batch_id") == batch_id).select("message_id", "agente")
        leads.write(batch_id, al.apply_lead_assignments(cur_leads, done, when))
        stamps = done.select(F.col("agente").alias("email")).distinct().select(
            "email", ts_lit(when).alias("last_assigned"), ts_lit(when).alias("updated_at"))
        agents.write(batch_id, al.stamp_agents(cur_agents, stamps))

    _run(stream, root, "commands", handle)
    return log.read()
