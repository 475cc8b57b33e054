"""Versions of live tables, and the nightly batch against its jobs run one by one on copied folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.plans import nightly
from leadflow.sources.live import LiveTables, TablesChanged
from leadflow.sources.tables import append_rows, read_table, recorded_changes, save_snapshot


def test_versions_switch_in_one_step(spark, small_tables, tmp_path):
    live = LiveTables(spark, str(tmp_path / "live"), small_tables)
    agents, logs = live.read("agents").count(), live.read("audit_logs").count()

    def retire(spark, tables, fail=False):
        old = read_table(spark, tables, "agents")
        save_snapshot(spark, old.limit(1), "agents")
        append_rows(spark, read_table(spark, tables, "audit_logs").limit(2), "audit_logs")
        save_snapshot(spark, old.select("email"), "retired")
        if fail:
            raise ValueError("made up for the test")
        return old

    with pytest.raises(ValueError):
        live.run(retire, fail=True)
    assert (live.version(), live.read("agents").count()) == (1, agents)
    assert live.run(retire).count() == agents
    assert (live.version(), live.read("agents").count(), live.read("audit_logs").count()) == (2, 1, logs + 2)
    live.run(retire)
    assert live.read("retired").count() == agents + 1
    assert LiveTables(spark, str(tmp_path / "live"), small_tables).read("audit_logs").count() == logs + 4

    def meanwhile(spark, tables):
        other = LiveTables(spark, live.root)
        with recorded_changes(f"{live.root}/data") as changes:
            save_snapshot(spark, read_table(spark, tables, "agents"), "agents")
        other._publish(other.version() + 1, other._after(tables, changes))
        return retire(spark, tables)

    with pytest.raises(TablesChanged):
        live.run(meanwhile)
    assert (live.version(), live.read("audit_logs").count()) == (4, logs + 4)


def test_many_added_folders_become_one(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr("leadflow.sources.live.MOST_FOLDERS", 3)
    live = LiveTables(spark, str(tmp_path / "live"), small_tables)
    start = live.read("audit_logs").count()
    add = lambda spark, tables: append_rows(spark, read_table(spark, tables, "audit_logs").limit(1), "audit_logs")
    for _ in range(5):
        live.run(add)
    assert live.read("audit_logs").count() == start + 5 and len(live.tables().folders["audit_logs"]) <= 3


def test_nightly_load_equals_its_jobs_one_by_one(spark, small_tables, tmp_path):
    report = nightly.nightly_load(spark, small_tables, target=str(tmp_path / "night"))
    night = LiveTables(spark, str(tmp_path / "night"))

    folder = small_tables
    for k, (job, _) in enumerate(nightly.STAGES):
        with recorded_changes(str(tmp_path / f"own{k}")) as changes:
            job(spark, folder)
        after = str(tmp_path / f"tables{k}")
        os.makedirs(after)
        for name in schemas.TABLES:
            rows = spark.read.schema(schemas.TABLES[name]).parquet(changes.replaced.get(name, f"{folder}/{name}.parquet"), *changes.added.get(name, []))
            rows.write.parquet(f"{after}/{name}.parquet")
        folder = after
    for name in ("leads", "ventas", "agents"):
        # Ids that a job draws differ from run to run.
        one, other = (t.drop("id") for t in (night.read(name), read_table(spark, folder, name)))
        assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0, name

    assert len({r.dia for r in report.collect()}) == report.count()
    sums = report.agg(F.sum("total_leads"), F.sum("sales")).first()
    assert tuple(sums) == (night.read("leads").count(), night.read("ventas").count())
    assert night.read("quarantine_lead").filter(F.size("bad_fields") == 0).count() == 0 < night.read("quarantine_lead").count()
    assert night.read("call_outcome_processing_outcomes").filter("outcome = 'not_found'").count() > 0
    assert night.read("sale_outbox").count() > 0 and night.read("day_report").count() == report.count()
