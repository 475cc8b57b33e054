"""Spreadsheet jobs: reading sheets, typed imports, and the full reload from exported sheets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions.text import strip_ws
from leadflow.functions.times import DEFAULT_TZ, utc
from leadflow.operators import imports as im
from leadflow.operators import records as rc
from leadflow.operators.merge import conform
from leadflow.session import snapshot_path
from leadflow.sources.sheets import ALL_DATED_SHEETS, HEADERLESS, parse_sheet_time, read_sheet as read_lines
from leadflow.sources.tables import materialize, read_table, read_written, save_snapshot, write_table

DEFAULT_WANTED = ["Email", "Estado", "LastSeen", "MaxLeads", "LastAssigned", "UltimaActualizacion"]


def _rows(spark, tables):
    return read_table(spark, tables, "sheet_rows")


def read_sheet(spark: SparkSession, tables: str, sheet: str = "agentes", header: bool = True,
               wanted=None) -> DataFrame:
    """One exported sheet as string columns found by header variant, else by position.

    `wanted` is a list of names or of (name, position) pairs.
    """
    spec = []
    for w in wanted or DEFAULT_WANTED:
        name, pos = (w, None) if isinstance(w, str) else w
        spec.append((name, [name], pos))
    headerless = frozenset() if header else frozenset({sheet})
    if header and sheet in HEADERLESS:
        headerless = frozenset()
    return read_lines(_rows(spark, tables), sheet, spec, headerless)


def normalize_timestamps(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Cell 0 of every dated sheet's data lines, parsed day-first to a UTC instant."""
    rows = _rows(spark, tables).filter(F.col("sheet").isin(*ALL_DATED_SHEETS))
    data = rows.filter(F.col("sheet").isin(*HEADERLESS) | (F.col("file_row") != 1))
    raw = strip_ws(F.try_element_at(F.col("cells"), F.lit(1)))
    return data.select("sheet", "file_row", raw.alias("raw"), parse_sheet_time(raw, tz).alias("ts"))


def import_agents(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Agent records from the agent sheet."""
    return im.import_agents(_rows(spark, tables), tz)


def infer_lead_status(spark: SparkSession, tables: str) -> DataFrame:
    """State and outcome of each imported lead line."""
    return im.infer_lead_status(_rows(spark, tables))


def fill_record_defaults(spark: SparkSession, tables: str, as_of: datetime | None = None,
                         tz: str = DEFAULT_TZ) -> DataFrame:
    """Message key and default times of each imported lead line."""
    return im.fill_record_defaults(_rows(spark, tables), utc(as_of), tz)


def consolidate_lead_sheets(spark: SparkSession, tables: str, as_of: datetime | None = None,
                            tz: str = DEFAULT_TZ) -> DataFrame:
    """One lead per message key from the four lead sheets; the merged leads are written."""
    summary, merged = im.consolidate_lead_sheets(_rows(spark, tables), utc(as_of), tz)
    save_snapshot(spark, merged, "leads")
    return summary


def reconcile_lead_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """Which leads of the lead sheets are missing from the stored table, or stored with other values."""
    return im.reconcile_lead_sheets(_rows(spark, tables), read_table(spark, tables, "leads"))


def apply_release_history(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Who released each lead, when and why, patched onto known leads."""
    out, patched = im.apply_release_history(_rows(spark, tables), read_table(spark, tables, "leads"), tz)
    out = materialize(spark, out, "release_history")
    save_snapshot(spark, patched, "leads")
    return out


def import_leads(spark: SparkSession, tables: str, as_of: datetime | None = None,
                 tz: str = DEFAULT_TZ) -> DataFrame:
    """Every lead line of the four lead sheets as a typed lead record."""
    return im.lead_lines(_rows(spark, tables), utc(as_of), tz)


def import_sales(spark: SparkSession, tables: str, as_of: datetime | None = None,
                 tz: str = DEFAULT_TZ) -> DataFrame:
    """Sale records from the back-office sheet."""
    return im.import_sales(_rows(spark, tables), utc(as_of), tz)


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def full_reload(spark: SparkSession, tables: str, as_of: datetime | None = None, tz: str = DEFAULT_TZ,
                target: str | None = None) -> DataFrame:
    """Rebuild leads, sales, agents and an empty audit log from the exported sheets; keep the catalog.

    Order: agents, sales, the four lead sheets, then the release sheet.
    Returns the row count of each table written under `target`.
    """
    at = utc(as_of)
    rows = _rows(spark, tables)
    root = (target or snapshot_path(spark, "reload")).rstrip("/")
    agent_recs = im.import_agents(rows, tz).select(
        F.col("file_row").alias("seq"), "email", "estado", "last_seen", "max_leads", "last_assigned",
        F.lit(None).cast("timestamp").alias("updated_at"))
    agents = rc.upsert_agents(_empty(spark, schemas.AGENTS), agent_recs, at)
    sale_recs = im.import_sales(rows, at, tz).withColumnRenamed("file_row", "seq")
    sales = rc.upsert_sales(_empty(spark, schemas.SALES), sale_recs, at)
    _, leads = im.consolidate_lead_sheets(rows, at, tz)
    _, leads = im.apply_release_history(rows, leads, tz)
    counts = []
    for name, df in [("agents", agents), ("ventas", sales), ("leads", leads),
                     ("audit_logs", _empty(spark, schemas.AUDIT)), ("catalog_items", read_table(spark, tables, "catalog_items"))]:
        path = f"{root}/{name}"
        write_table(conform(df, schemas.TABLES[name]), path, name)
        counts.append(read_written(spark, path, name).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
