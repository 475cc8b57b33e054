"""Spreadsheet reading: header variants, fallback positions, cells, dates and imports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from leadflow.functions.times import SNAPSHOT_AS_OF
from leadflow.operators import imports as im
from leadflow.plans import sheets_jobs
from leadflow.sources.sheets import parse_sheet_time, read_sheet
from tests.builders import table

ROWS = "sheet string, file_row long, cells array<string>"


def test_header_variants_rightmost_cell_and_positions(spark):
    # Made-up sheet lines for the test.
    rows = [("s", 1, ["email", " Max Leads ", "EMAIL", "x"]),
            ("s", 2, ["a@x", "3", "b@x ", None]),
            ("s", 3, ["c@x", "", "  ", "tail"])]
    df = spark.createDataFrame(rows, ROWS)
    out = read_sheet(df, "s", [("Email", ["Email"], None), ("MaxLeads", ["Max Leads"], None),
                               ("Fourth", ["Nope"], 3), ("Far", ["Nope"], 9)])
    got = {r.file_row: (r.Email, r.MaxLeads, r.Fourth, r.Far) for r in out.collect()}
    assert got == {2: ("b@x", "3", None, None), 3: ("", None, "tail", None)}


def test_headerless_sheet_uses_positions(spark):
    rows = [("leads_exitosos", 1, ["a", "b"]), ("leads_exitosos", 2, ["c", "d"])]
    out = read_sheet(spark.createDataFrame(rows, ROWS), "leads_exitosos", [("second", ["B"], 1)])
    assert sorted((r.file_row, r.second) for r in out.collect()) == [(1, "b"), (2, "d")]


def test_day_first_dates(spark):
    vals = ["4/3/2026 9:31:33", "24/3/2026", "31/2/2026", "2026-11-30T23:00:00Z", "13/13/2026", "x"]
    df = spark.createDataFrame([(v,) for v in vals], "raw string")
    got = [r.ts for r in df.select(parse_sheet_time(F.col("raw")).alias("ts")).collect()]
    assert got == [datetime(2026, 3, 4, 12, 31, 33), datetime(2026, 3, 24, 3, 0), None,
                   datetime(2026, 11, 30, 23, 0), None, None]


def test_agent_capacity_defaults(spark):
    rows = [("agentes", 1, ["Email", "Estado", "LastSeen", "MaxLeads", "LastAssigned", "UltimaActualizacion"]),
            ("agentes", 2, ["a@x", "", "1/11/2026", "0", "2/11/2026", "3/11/2026"]),
            ("agentes", 3, ["b@x", "ACTIVO", None, None, None, None]),
            ("agentes", 4, ["c@x", None, None, "3 leads", None, None]),
            ("agentes", 5, ["  ", None, None, "2", None, None])]
    got = {r.email: (r.estado, r.max_leads, r.last_assigned)
           for r in im.import_agents(spark.createDataFrame(rows, ROWS)).collect()}
    assert got == {"a@x": ("OFFLINE", 1, datetime(2026, 11, 3, 3, 0)), "b@x": ("ACTIVO", 1, None),
                   "c@x": ("OFFLINE", 3, None)}


def test_status_inference_and_consolidation(spark):
    header = ["MessageId", "EstadoLead", "Estado", "Resultado", "Fecha Gmail", "Nombre"]
    rows = [("contactos", 1, header), ("contactos", 2, ["k1", "", "seguimiento", None, "1/11/2026", "A"]),
            ("leads_descartados", 1, header), ("leads_descartados", 7, ["k1", None, None, None, "2/11/2026", "B"]),
            ("leads_seguimiento", 1, header), ("leads_seguimiento", 3, [None, None, None, "  ", None, "C"])]
    df = spark.createDataFrame(rows, ROWS)
    status = {(r.sheet, r.file_row): (r.estado, r.resultado) for r in im.infer_lead_status(df).collect()}
    assert status == {("contactos", 2): ("SEGUIMIENTO", None), ("leads_descartados", 7): ("CERRADO", "No Venta"),
                      ("leads_seguimiento", 3): ("SEGUIMIENTO", "")}
    summary, merged = im.consolidate_lead_sheets(df, SNAPSHOT_AS_OF)
    s = {r.message_id: (r.first_sheet, r.last_sheet, r.lines) for r in summary.collect()}
    assert s == {"k1": ("contactos", "leads_descartados", 2), "mig_leads_seguimiento_3": ("leads_seguimiento",) * 2 + (1,)}
    k1 = merged.filter("message_id = 'k1'").first()
    assert (k1.nombre, k1.estado, k1.fecha_gmail.day) == ("B", "CERRADO", 1)


def test_release_history_last_line_wins_and_unknown_keys_are_reported(spark):
    from tests.builders import table
    header = ["Fecha", "MessageId", "Agente", "LiberadoPor", "Motivo"]
    rows = [("leads_liberados", 1, header),
            ("leads_liberados", 2, ["1/11/2026 10:00", "k1", "a", "a@x", "motivo uno"]),
            ("leads_liberados", 5, ["2/11/2026", "k1", "a", "b@x", None]),
            ("leads_liberados", 3, ["3/11/2026", "", "a", "c@x", "x"]),
            ("leads_liberados", 4, ["3/11/2026", "ghost", "a", "c@x", "y"])]
    leads = table(spark, "leads", [{"message_id": "k1", "estado": "NUEVO", "liberado_motivo": "old"},
                                   {"message_id": "k2", "estado": "NUEVO", "liberado_motivo": "keep"}])
    out, patched = im.apply_release_history(spark.createDataFrame(rows, ROWS), leads)
    got = {r.message_id: (r.liberado_por, r.liberado_en, r.liberado_motivo, r.known) for r in out.collect()}
    assert got == {"k1": ("b@x", datetime(2026, 11, 2, 3, 0), None, True),
                   "ghost": ("c@x", datetime(2026, 11, 3, 3, 0), "y", False)}
    after = {r.message_id: r.liberado_motivo for r in patched.collect()}
    assert after == {"k1": None, "k2": "keep"}


def test_missing_keys_and_default_times(spark):
    header = ["MessageId", "Fecha Gmail", "FechaCierre"]
    rows = [("contactos", 1, header), ("contactos", 4, ["  ", "5/11/2026", None]),
            ("contactos", 5, ["k", None, "6/11/2026 08:00"])]
    got = {r.file_row: (r.message_id, r.created_at, r.updated_at)
           for r in im.fill_record_defaults(spark.createDataFrame(rows, ROWS), SNAPSHOT_AS_OF).collect()}
    assert got == {4: ("mig_contactos_4", datetime(2026, 11, 5, 3, 0), datetime(2026, 11, 5, 3, 0)),
                   5: ("k", datetime(2026, 12, 1, 2, 59, 59), datetime(2026, 11, 6, 11, 0))}


def test_sheets_are_reconciled_with_stored_leads(spark):
    # Made-up lines: key, state, outcome and agent of each.
    head = ["MessageId", "EstadoLead", "Resultado", "Agente"]
    rows = [("contactos", 1, head), ("contactos", 2, ["m1", "nuevo", None, "a"]), ("contactos", 3, ["m2", "ASIGNADO", None, "a"]),
            ("contactos", 4, ["gone", None, None, None]), ("contactos", 5, ["m2", "ASIGNADO", None, "a"]), ("contactos", 6, [None, None, None, None]),
            ("leads_seguimiento", 1, head), ("leads_seguimiento", 2, ["m1", "", "Seguimiento", " B "])]
    leads = table(spark, "leads", [
        {"message_id": "m1", "estado": "SEGUIMIENTO", "resultado": "", "agente": "b"}, {"message_id": "m2", "estado": "ASIGNADO", "agente": "a"},
        {"message_id": "unlisted", "estado": "NUEVO"}])
    found = im.reconcile_lead_sheets(spark.createDataFrame(rows, ROWS), leads).collect()
    assert sorted(map(tuple, found)) == [
        ("gone", "missing", [], "contactos", 4), ("m1", "different", ["agente", "resultado"], "leads_seguimiento", 2),
        ("m2", "equal", [], "contactos", 5), ("mig_contactos_6", "missing", [], "contactos", 6)]


def test_every_consolidated_lead_is_reconciled(spark, small_tables):
    found = sheets_jobs.reconcile_lead_sheets(spark, small_tables).select("message_id", F.col("sheet").alias("last_sheet"), F.col("file_row").alias("last_row"))
    wanted = sheets_jobs.consolidate_lead_sheets(spark, small_tables).select("message_id", "last_sheet", "last_row")
    assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0 < found.count()
