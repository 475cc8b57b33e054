"""Spreadsheet exports (`sheet_rows`: sheet, file_row, cells) to typed columns.

Each wanted column is found by header name variants, else by a fallback
position.  Header positions are resolved once per sheet (a tiny table,
one row per sheet) and broadcast to the data rows; no Python runs per row.

Header matching: a wanted name W is tried as W, lower(W), upper(W) and W
with runs of white space as '_'; a header cell H offers trim(H), its lower
and upper forms, and its white-space-as-'_' form.  The first form of W that
any cell offers wins, and among cells offering it the rightmost one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import cell, strip_ws
from leadflow.functions.times import DEFAULT_TZ

HEADERLESS = frozenset({"leads_exitosos"})
LEAD_SHEETS = ["contactos", "leads_seguimiento", "leads_exitosos", "leads_descartados"]
AGENT_SHEET, SALES_SHEET, RELEASE_SHEET = "agentes", "ventas_detall_backoffice", "leads_liberados"
ALL_DATED_SHEETS = [*LEAD_SHEETS, SALES_SHEET, RELEASE_SHEET]


def name_forms(name: str) -> list[str]:
    return list(dict.fromkeys([name, name.lower(), name.upper(), re.sub(r"\s+", "_", name)]))


def _cell_forms(h: Column) -> Column:
    t = strip_ws(h)
    return F.array(t, F.lower(t), F.upper(t), F.regexp_replace(t, r"\s+", "_"))


def _wanted_forms(spark, wanted) -> DataFrame:
    """(column, priority, form): every form of every header name of each wanted column, in trial order."""
    rows = []
    for col, names, _ in wanted:
        prio = 0
        for name in names:
            for form in name_forms(name):
                rows.append((col, prio, form))
                prio += 1
    return spark.createDataFrame(rows, "_col string, _prio int, _form string")


def header_positions(headers: DataFrame, wanted) -> DataFrame:
    """(_ss, _pos map<column, index>): where each wanted column sits in each sheet's header.

    Header cells are exploded to (index, form); the earliest-tried form that
    any cell offers wins, and among those cells the rightmost.
    """
    cells = headers.select("_ss", F.posexplode("_h").alias("_i", "_cell"))
    forms = cells.select("_ss", "_i", F.explode(_cell_forms(F.col("_cell"))).alias("_form")).distinct()
    hits = forms.join(F.broadcast(_wanted_forms(headers.sparkSession, wanted)), "_form")
    best = (hits.groupBy("_ss", "_col").agg(F.min(F.struct(F.col("_prio"), (-F.col("_i")).alias("_neg")))
                                            .alias("_b"))
            .select("_ss", "_col", (-F.col("_b._neg")).alias("_idx")))
    return best.groupBy("_ss").agg(F.map_from_entries(F.collect_list(F.struct("_col", "_idx"))).alias("_pos"))


Wanted = Sequence[tuple[str, Sequence[str], int | None]]


def read_sheet(rows: DataFrame, sheets: str | Sequence[str], wanted: Wanted,
               headerless: frozenset = HEADERLESS, own_positions: bool = False) -> DataFrame:
    """Data lines of `sheets` with one trimmed string column per wanted (column, names, position).

    Line 1 is the header of every sheet not in `headerless` and is never
    data.  An empty or NULL cell gives NULL; a blank one ''.  With
    `own_positions`, a position whose header names another wanted column is
    no fallback.
    """
    names = [sheets] if isinstance(sheets, str) else list(sheets)
    mine = rows.filter(F.col("sheet").isin(*names))
    has_header = ~F.col("sheet").isin(*headerless) if headerless else F.lit(True)
    headers = (mine.filter(has_header & (F.col("file_row") == 1))
               .dropDuplicates(["sheet"]).select(F.col("sheet").alias("_ss"), F.col("cells").alias("_h")))
    found = header_positions(headers, wanted)
    def fallback(pos: int | None) -> Column:
        if pos is None or not own_positions:
            return F.lit(pos).cast("int")
        taken = F.coalesce(F.array_contains(F.map_values("_pos"), F.lit(pos)), F.lit(False))
        return F.when(~taken, F.lit(pos))

    # One row per sheet: the position of every wanted column (header match, else fallback).
    sheet_list = mine.sparkSession.createDataFrame([(n,) for n in names], "_sheet string")
    positions = sheet_list.join(found, F.col("_sheet") == F.col("_ss"), "left").select(
        "_sheet", F.array(*[
            F.coalesce(F.col("_pos")[col].cast("int"),
                       fallback(pos))
            for col, _, pos in wanted]).alias("_idx"))
    data = mine.filter(~(has_header & (F.col("file_row") == 1)))
    j = data.join(F.broadcast(positions), F.col("sheet") == F.col("_sheet"))
    return j.select("sheet", "file_row", *[
        cell(F.try_element_at(F.col("cells"), F.col("_idx")[k] + 1)).alias(col)
        for k, (col, _, _) in enumerate(wanted)])


# --- dates ----------------------------------------------------------------------------------

_DMY = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$"


def parse_sheet_time(raw: Column, tz: str = DEFAULT_TZ) -> Column:
    """Instant of a typed date: day-first d/M/yyyy [H:m[:s]] or ISO yyyy-MM-dd[(T| )HH:mm[:ss[.f]]][Z|±hh:mm].

    The text is checked against the two shapes, then split into its digit
    groups; text without an offset is local time in `tz`.  Impossible dates
    or times and any other text give NULL.
    """
    t = strip_ws(raw)
    offset = F.regexp_extract(t, r"(Z|[+-]\d{2}:\d{2})$", 1)
    body = F.when(offset == "", t).otherwise(F.left(t, F.length(t) - F.length(offset)))
    parts = F.split(body, r"[^0-9]+")

    def part(i: int, default: int = 0) -> Column:
        return F.coalesce(F.try_element_at(parts, F.lit(i + 1)).try_cast("int"), F.lit(default))

    sec = part(5)
    dmy = F.when(t.rlike(_DMY) & (sec < 60), F.try_make_timestamp(
        part(2), part(1), part(0), part(3), part(4), sec.cast("decimal(16,6)"), F.lit(tz)))
    frac = F.try_element_at(parts, F.lit(7))
    seconds = sec.cast("decimal(16,6)") + F.coalesce(
        F.concat(F.lit("0."), F.substring(frac, 1, 6)).try_cast("decimal(16,6)"), F.lit(0).cast("decimal(16,6)"))
    zone = F.when(offset == "", F.lit(tz)).when(offset == "Z", F.lit("UTC")).otherwise(offset)
    iso = F.when(t.rlike(_ISO) & (sec < 60), F.try_make_timestamp(
        part(0), part(1), part(2), part(3), part(4), seconds, zone))
    return F.coalesce(dmy, iso)


def parse_sheet_times(raws: list[Column], tz: str = DEFAULT_TZ) -> Column:
    """`parse_sheet_time` of several cells at once, as an array in the same order.

    One `transform` over the cells keeps the parser's generated code in one
    place, instead of once per column of a wide projection.
    """
    return F.transform(F.array(*[r.cast("string") for r in raws]), lambda x: parse_sheet_time(x, tz))


def leading_int(raw: Column) -> Column:
    """The leading optionally signed integer of a text ('3 leads' gives 3), else NULL."""
    return F.regexp_extract(strip_ws(raw), r"^([+-]?\d+)", 1).try_cast("int")
