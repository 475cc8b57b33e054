"""Streams equal their batch jobs over many micro-batches, in any arrival order, across a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.operators import dedup
from leadflow.sources.tables import read_table
from leadflow.streaming import jobs
from tests.builders import at, table


def _split(spark, tables, name, parts, order=None):
    """Write `name` as `parts` files under a new folder, in `order`, so a stream reads several batches."""
    folder = tempfile.mkdtemp(prefix="leadflow-stream-src-")
    df = read_table(spark, tables, name)
    if order is None:
        df = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns[:2]), F.lit(parts)))
    else:
        df = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)) - 1)
    for p in range(parts):
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet", f"part-{p:03d}"))
    return folder


def _arrivals(df):
    return sorted((r.mail_id, str(r.received_at), r.outcome) for r in df.collect())


def _as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_phone_duplicates_stream_equals_batch_in_any_order(spark, small_tables):
    src = _split(spark, small_tables, "leads", 4)
    got = jobs.stream_phone_duplicates(spark, small_tables, source=src, max_files_per_trigger=1,
                                       state_root=tempfile.mkdtemp(prefix="leadflow-state-"))
    want = dedup.flag_phone_duplicates(read_table(spark, small_tables, "leads"))
    assert _as_dict(got, "message_id", "flagged", "match_count") == _as_dict(want, "message_id", "flagged", "match_count")


def test_sale_guard_stream_equals_batch_across_restart(spark, small_tables):
    src = _split(spark, small_tables, "ventas", 3)
    state = tempfile.mkdtemp(prefix="leadflow-state-")
    first = os.path.join(src, "ventas.parquet")
    parts = sorted(os.listdir(first))
    hidden = os.path.join(src, "later")
    os.makedirs(hidden)
    os.rename(os.path.join(first, parts[-1]), os.path.join(hidden, parts[-1]))
    jobs.stream_sale_guard(spark, small_tables, source=src, state_root=state, max_files_per_trigger=1)
    os.rename(os.path.join(hidden, parts[-1]), os.path.join(first, parts[-1]))
    got = jobs.stream_sale_guard(spark, small_tables, source=src, state_root=state, max_files_per_trigger=1)
    want = dedup.suppress_repeat_sales(read_table(spark, small_tables, "ventas"))
    assert _as_dict(got, "id", "accepted") == _as_dict(want, "id", "accepted")


def test_mail_stream_equals_batch_ingest(spark, small_tables):
    from leadflow.functions.times import SNAPSHOT_AS_OF
    from leadflow.operators import intake
    src = _split(spark, small_tables, "mail_messages", 3, order="received_at")
    state = tempfile.mkdtemp(prefix="leadflow-state-")
    got = jobs.stream_leads(spark, small_tables, source=src, max_files_per_trigger=1, state_root=state)
    outcomes, inserted = intake.ingest_leads(read_table(spark, small_tables, "leads"),
                                             read_table(spark, small_tables, "mail_messages"), SNAPSHOT_AS_OF)
    assert _arrivals(got) == _arrivals(outcomes)
    built = jobs.stream_leads_table(spark, small_tables, state)
    assert sorted(r.message_id for r in built.collect()) == sorted(
        r.message_id for r in read_table(spark, small_tables, "leads").unionByName(inserted).collect())


def test_presence_spans_merge_late_beats(spark, small_tables):
    src = _split(spark, small_tables, "agent_events", 3)
    got = jobs.stream_presence(spark, small_tables, source=src, max_files_per_trigger=1,
                               state_root=tempfile.mkdtemp(prefix="leadflow-state-"))
    beats = (read_table(spark, small_tables, "agent_events").filter(F.col("kind").isin("touch", "init"))
             .select(F.lower(F.trim("email")).alias("email"), F.col("event_ts").alias("span_start"),
                     F.col("event_ts").alias("last_beat"), F.lit(1).cast("long").alias("beats")))
    want = jobs.merge_spans(beats)
    assert sorted((r.email, r.span_start, r.beats) for r in got.collect()) == \
        sorted((r.email, r.span_start, r.beats) for r in want.collect())


def test_mail_stream_restart_neither_loses_nor_doubles(spark, small_tables):
    from leadflow.functions.times import SNAPSHOT_AS_OF
    from leadflow.operators import intake
    src = _split(spark, small_tables, "mail_messages", 3, order="received_at")
    state = tempfile.mkdtemp(prefix="leadflow-state-")
    folder = os.path.join(src, "mail_messages.parquet")
    last = sorted(os.listdir(folder))[-1]
    parked = os.path.join(src, "later")
    os.makedirs(parked)
    os.rename(os.path.join(folder, last), os.path.join(parked, last))
    jobs.stream_leads(spark, small_tables, source=src, state_root=state, max_files_per_trigger=1)
    os.rename(os.path.join(parked, last), os.path.join(folder, last))
    got = jobs.stream_leads(spark, small_tables, source=src, state_root=state, max_files_per_trigger=1)
    outcomes, _ = intake.ingest_leads(read_table(spark, small_tables, "leads"),
                                      read_table(spark, small_tables, "mail_messages"), SNAPSHOT_AS_OF)
    assert _arrivals(got) == _arrivals(outcomes)
    built = jobs.stream_leads_table(spark, small_tables, state)
    assert built.count() == built.select("message_id").distinct().count()


def test_alerts_fire_once_when_their_time_has_come(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    lead = lambda key, estado: {"message_id": key, "estado": estado, "fecha_asignacion": at(0), "created_at": at(0)}
    rows = table(spark, "leads", [lead("slow", "ASIGNADO"), lead("answered", "ASIGNADO")])
    rows.write.parquet(f"{source}/leads.parquet")
    run = lambda minutes: sorted((r.rule, r.message_id) for r in jobs.stream_sla_alerts(
        spark, source, at(minutes=minutes), state_root=state).collect())
    assert run(5) == []
    table(spark, "leads", [lead("answered", "CERRADO") | {"updated_at": at(minutes=9)}]).write.mode("append").parquet(f"{source}/leads.parquet")
    assert run(60) == [("stuck", "slow")]
    assert run(60) == run(70) == run(50) == run(20) == [("stuck", "slow")]
