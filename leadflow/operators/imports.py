"""Spreadsheet imports: agents, lead sheets, back-office sales and release history.

Every import is one projection over `sources.sheets.read_sheet`; lead
sheets are then merged by message key with the upsert rules (later sheets
and lines win, the first line keeps the origin fields).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions.text import blank_to_null, coalesce_nonempty
from leadflow.functions.times import DEFAULT_TZ, SNAPSHOT_AS_OF, ts_lit
from leadflow.operators.merge import conform, overlay, record_id
from leadflow.operators.records import LEAD_FIRST_COLUMNS
from leadflow.sources.sheets import (
    AGENT_SHEET, LEAD_SHEETS, RELEASE_SHEET, SALES_SHEET, leading_int, parse_sheet_time, parse_sheet_times,
    read_sheet,
)

AGENT_COLUMNS = [("Email", ["Email"], None), ("Estado", ["Estado"], None), ("LastSeen", ["LastSeen"], None),
                 ("MaxLeads", ["MaxLeads"], None), ("LastAssigned", ["LastAssigned"], None),
                 ("UltimaActualizacion", ["UltimaActualizacion"], None)]

# Lead columns of the lead sheets: (column, header names, fallback position of the 43-field layout).
LEAD_SHEET_COLUMNS = [
    ("fecha_gmail", ["Fecha Gmail", "Fecha"], 0), ("origen", ["Origen"], 1), ("url", ["Url"], 2),
    ("equipo", ["Equipo"], 3), ("plan", ["Plan"], 4), ("utm", ["Utm"], 5), ("linea", ["Linea"], 6),
    ("horario", ["Horario"], 7), ("timestamp_sheet", ["Timestamp"], 8), ("nombre", ["Nombre"], 9),
    ("documento", ["Documento"], 10), ("compania", ["Compania"], 11), ("operacion", ["Operacion"], 12),
    ("tsource", ["Tsource"], 13), ("modal", ["Modal"], 14), ("direccion", ["Direccion"], 15),
    ("email", ["Email"], 16), ("message_id", ["MessageId", "message_id"], 17), ("estado_raw", ["Estado"], 18),
    ("agente", ["Agente"], 19), ("fecha_asignacion", ["FechaAsignacion"], 20),
    ("resultado_raw", ["Resultado"], 21), ("fecha_cierre", ["FechaCierre"], 22), ("notas", ["Notas"], 23),
    ("minutos_asignacion", ["MinutosAsignacion"], 24), ("sla_asignacion", ["SLA_Asignacion"], 25),
    ("tip_tipo", ["Tip_Tipo"], 26), ("tip_resultado", ["Tip_Resultado"], 27), ("tip_motivo", ["Tip_Motivo"], 28),
    ("tip_submotivo", ["Tip_Submotivo"], 29), ("rellamar_en", ["RellamarEn"], 30),
    ("agente_original", ["AgenteOriginal"], 31), ("seguimiento_tomado_por", ["SeguimientoTomadoPor"], 32),
    ("seguimiento_tomado_en", ["SeguimientoTomadoEn"], 33), ("liberado_por", ["LiberadoPor"], 34),
    ("liberado_en", ["LiberadoEn"], 35), ("liberado_motivo", ["LiberadoMotivo"], 36),
    ("reagendar_tipo", ["ReagendarTipo"], 37), ("nocontacto_intentos", ["NoContactoIntentos"], 38),
    ("error", ["Error"], 39), ("cantidad_ventas", ["Cantidad_Ventas"], 40), ("tracking", ["Tracking"], 41),
    ("gaid", ["GAID"], 42),
]
STATE_COLUMNS = [("EstadoLead", ["EstadoLead"], None), ("Estado", ["Estado"], None),
                 ("Resultado", ["Resultado"], None)]
KEY_COLUMNS = [("MessageId", ["MessageId"], 17), ("message_id_alt", ["message_id"], 17),
               ("FechaGmail", ["Fecha Gmail"], 0), ("Fecha", ["Fecha"], 0), ("FechaCierre", ["FechaCierre"], 22)]
RELEASE_COLUMNS = [("Fecha", ["Fecha"], 0), ("MessageId", ["MessageId"], 1), ("LiberadoPor", ["LiberadoPor"], 3),
                   ("Motivo", ["Motivo"], 4)]
# Back-office sales sheet: (column, header names in order of preference, fallback position).
SALE_SHEET_COLUMNS = [
    ("agente", ["Agente"], 1), ("message_id", ["MessageId", "message_id"], 2), ("producto", ["Producto"], 3),
    ("tipo_venta", ["TipoVenta"], 5), ("tipo_venta_original", ["TipoVentaOriginal"], 4),
    ("cliente_vendedor", ["Cliente_Vendedor"], 6), ("cliente_nombre", ["Cliente_Nombre"], 7),
    ("cliente_cedula", ["Cliente_Cedula"], 8), ("cliente_email", ["Cliente_Email"], 9),
    ("cliente_nacimiento", ["Cliente_Nacimiento"], 10), ("cliente_telefono", ["Cliente_Telefono"], 11),
    ("dir_depto", ["Dir_Depto"], 12), ("dir_loc", ["Dir_Loc"], 13), ("dir_barrio", ["Dir_Barrio"], 14),
    ("dir_calle", ["Dir_Calle"], 15), ("dir_puerta", ["Dir_Puerta"], 16), ("dir_tipo", ["Dir_Tipo"], 17),
    ("dir_apto", ["Dir_Apto"], 18), ("dir_esq1", ["Dir_Esq1"], 19), ("dir_esq2", ["Dir_Esq2"], 20),
    ("venta_plan", ["Venta_Plan"], 21), ("venta_vigencia", ["Venta_Vigencia"], 22), ("venta_clc", ["Venta_CLC"], 23),
    ("venta_llevaequipo", ["Venta_LlevaEquipo"], 24), ("venta_equipo", ["Venta Reco", "Equipo", "Venta_Equipo"], 25),
    ("venta_pago", ["Venta_Pago"], 26), ("venta_precio", ["Venta_Precio"], 27), ("venta_cuotas", ["Venta_Cuotas"], 28),
    ("dg_solicita", ["DG_Solicita"], 29), ("dg_importe", ["DG_Importe"], 30), ("dg_corresponde", ["DG_Corresponde"], 31),
    ("envio_tipo", ["Envio_Tipo"], 32), ("envio_detalles", ["Envio_Detalles"], 33),
    ("cobro_importe", ["Cobro_Importe"], 34), ("cobro_motivo", ["Cobro_Motivo"], 35),
    ("cobro_linkemail", ["Cobro_LinkEmail"], 36), ("link_enviado", ["Link_Enviado"], 37),
    ("nombre_link", ["Nombre_Link"], 38), ("plateran_cargado", ["Plateran_Cargado"], 39),
    ("plateran_so", ["Plateran_SO"], 40), ("estado_pedido", ["Estado_Pedido"], 41),
    ("controldoc_subido", ["ControlDoc_Subido"], 42), ("controldoc_estado", ["ControlDoc_Estado"], 43),
    ("porta_nip", ["Porta_NIP"], 44),
    ("vendedor_comentarios", ["COMENTARIOS", "OBSERVACIONES", "VendedorComentarios"], 45),
    ("vendedor_comentarios_por", ["VendedorComentariosPor"], 46),
    ("vendedor_comentarios_at", ["VendedorComentariosAt"], 47),
    ("backoffice_status", ["Estado", "BackofficeStatus"], 48),
    ("backoffice_sub_status", ["SubEstado", "BackofficeSubStatus"], 49),
    ("backoffice_agent", ["BO", "BackofficeAgent"], 50), ("backoffice_at", ["BackofficeAt"], 51),
    ("origen", ["Origen"], 52), ("backoffice_notas", ["BackofficeNotas"], 53),
    ("valor_plan", ["Valor plan"], 54), ("valor_telefono", ["Valor telefono"], 55), ("revenue", ["Revenue"], 56),
    ("revenuedolar", ["Revenuedolar"], 57), ("bo_email_enviado_at", ["BO_EmailEnviadoAt"], 58),
    ("suptipo_reco", ["Suptipo Reco"], 59),
    ("bo_fecha_preventa", ["Fecha de Preventa", "fecha pre"], None),
    ("bo_fecha_proceso", ["fecha de proceso", "fecha pro"], None),
    ("bo_procesado_cancelado", ["Procesado cancelado"], None),
    ("bo_fecha_cancelado", ["Fecha de procesado cancelado"], None),
    ("bo_subtipo_venta", ["Subtipo de venta"], None), ("bo_columna1", ["Columna1"], None),
    ("bo_fecha_generic", ["FECHA"], None), ("bo_seguimiento", ["SEGUIMIENTO"], None),
    ("bo_seguimiento_interaccion", ["seguimiento interaccion"], None),
    ("_created", ["Fecha", "FECHA CUADRO"], 0), ("_closed", ["FechaCierre"], None),
]


def import_agents(rows: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Agent records from the agent sheet; lines without an email are dropped, repeats kept."""
    s = read_sheet(rows, AGENT_SHEET, AGENT_COLUMNS)
    cap = leading_int(F.col("MaxLeads"))
    return s.filter(F.col("Email").isNotNull() & (F.col("Email") != "")).select(
        "sheet", "file_row", F.col("Email").alias("email"),
        F.coalesce(blank_to_null(F.col("Estado")), F.lit("OFFLINE")).alias("estado"),
        F.when(cap.isNull() | (cap == 0), F.lit(1)).otherwise(cap).alias("max_leads"),
        parse_sheet_time(F.col("LastSeen"), tz).alias("last_seen"),
        parse_sheet_time(F.col("UltimaActualizacion"), tz).alias("last_assigned"))


def _status(s: DataFrame) -> tuple:
    """(estado, resultado) columns of lead lines read with STATE_COLUMNS."""
    raw = coalesce_nonempty(F.col("EstadoLead"), F.col("Estado"))
    by_sheet = (F.when(F.col("sheet") == "leads_seguimiento", "SEGUIMIENTO")
                .when(F.col("sheet").isin("leads_exitosos", "leads_descartados"), "CERRADO").otherwise("NUEVO"))
    estado = F.when(raw.isNotNull() & (F.upper(raw) != ""), F.upper(raw)).otherwise(by_sheet)
    resultado = F.when(F.col("Resultado").isNotNull(), F.col("Resultado")).when(
        F.col("sheet") == "leads_exitosos", "VENTA").when(F.col("sheet") == "leads_descartados", "No Venta")
    return estado, resultado


def infer_lead_status(rows: DataFrame) -> DataFrame:
    """State and outcome of each lead line, from its columns or from the sheet it came from."""
    s = read_sheet(rows, LEAD_SHEETS, STATE_COLUMNS)
    estado, resultado = _status(s)
    return s.select("sheet", "file_row", estado.alias("estado"), resultado.alias("resultado"))


def _defaults(as_of: datetime, tz: str) -> tuple:
    """(message_id, created_at, updated_at) columns of lead lines read with KEY_COLUMNS."""
    key = coalesce_nonempty(F.col("MessageId"), F.col("message_id_alt"))
    mail = parse_sheet_time(coalesce_nonempty(F.col("FechaGmail"), F.col("Fecha")), tz)
    closed = parse_sheet_time(F.col("FechaCierre"), tz)
    message_id = F.coalesce(key, F.concat(F.lit("mig_"), F.col("sheet"), F.lit("_"), F.col("file_row").cast("string")))
    return message_id, F.coalesce(mail, ts_lit(as_of)), F.coalesce(closed, mail, ts_lit(as_of))


def fill_record_defaults(rows: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Message key (else 'mig_<sheet>_<line>') and default creation and update times per lead line."""
    s = read_sheet(rows, LEAD_SHEETS, KEY_COLUMNS)
    message_id, created, updated = _defaults(as_of, tz)
    return s.select("sheet", "file_row", message_id.alias("message_id"), created.alias("created_at"),
                    updated.alias("updated_at"))


def lead_lines(rows: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every lead line as a typed lead record with (sheet, file_row, sheet_rank)."""
    s = read_sheet(rows, LEAD_SHEETS, LEAD_SHEET_COLUMNS + STATE_COLUMNS + KEY_COLUMNS)
    estado, resultado = _status(s)
    message_id, created, updated = _defaults(as_of, tz)
    j = s.select("*", estado.alias("_estado"), resultado.alias("_resultado"), message_id.alias("_key"),
                 created.alias("created_at"), updated.alias("updated_at"))
    rank = F.array_position(F.array(*[F.lit(n) for n in LEAD_SHEETS]), F.col("sheet"))
    times = ["fecha_gmail", "fecha_asignacion", "fecha_cierre", "rellamar_en", "seguimiento_tomado_en",
             "liberado_en"]
    raws = [coalesce_nonempty(F.col("FechaGmail"), F.col("Fecha"))] + [F.col(c) for c in times[1:]]
    j = j.withColumn("_times", parse_sheet_times(raws, tz))
    values = {c: F.col("_times")[k] for k, c in enumerate(times)}
    values["agente_original"] = coalesce_nonempty(F.col("agente_original"), F.col("agente"))
    values["nocontacto_intentos"] = F.coalesce(leading_int(F.col("nocontacto_intentos")), F.lit(0))
    values["estado"] = F.col("_estado")
    values["resultado"] = F.col("_resultado")
    values["message_id"] = F.col("_key")
    plain = [c for c, _, _ in LEAD_SHEET_COLUMNS if c not in values and not c.endswith("_raw")]
    return j.select("sheet", "file_row", rank.alias("sheet_rank"), "created_at", "updated_at",
                    *[F.col(c) for c in plain], *[v.alias(k) for k, v in values.items()])


def consolidate_lead_sheets(rows: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> tuple[DataFrame, DataFrame]:
    """(one summary row per message key, merged lead records).

    Lines rank by sheet order then line; the highest-ranked line wins on all
    columns except the origin fields, which the lowest-ranked line keeps.
    """
    lines = lead_lines(rows, as_of, tz)
    cols = [f.name for f in schemas.LEADS.fields if f.name not in ("id", "message_id")]
    packed = F.struct(F.col("sheet_rank"), F.col("file_row"), F.col("sheet"), *[F.col(c) for c in cols])
    per = lines.groupBy("message_id").agg(F.min(packed).alias("_first"), F.max(packed).alias("_last"),
                                          F.count(F.lit(1)).alias("lines"))
    summary = per.select("message_id", F.col("_first.sheet").alias("first_sheet"),
                         F.col("_first.file_row").alias("first_row"), F.col("_last.sheet").alias("last_sheet"),
                         F.col("_last.file_row").alias("last_row"), "lines")
    merged = per.select("message_id", *[
        (F.col(f"_first.{c}") if c in LEAD_FIRST_COLUMNS else F.col(f"_last.{c}")).alias(c) for c in cols])
    return summary, conform(merged, schemas.LEADS, {"id": record_id(F.col("message_id"))})


def apply_release_history(rows: DataFrame, leads: DataFrame, tz: str = DEFAULT_TZ) -> tuple[DataFrame, DataFrame]:
    """(release rows per key with `known`, leads with the three release fields patched)."""
    s = read_sheet(rows, RELEASE_SHEET, RELEASE_COLUMNS)
    keyed = s.filter(F.col("MessageId").isNotNull() & (F.col("MessageId") != ""))
    last = keyed.groupBy(F.col("MessageId").alias("message_id")).agg(
        F.max(F.struct("file_row", "LiberadoPor", "Fecha", "Motivo")).alias("_l"))
    known = leads.select(F.col("message_id").alias("_k"))
    out = (last.join(known, F.col("message_id") == F.col("_k"), "left")
           .select("message_id", F.col("_l.LiberadoPor").alias("liberado_por"),
                   parse_sheet_time(F.col("_l.Fecha"), tz).alias("liberado_en"),
                   F.col("_l.Motivo").alias("liberado_motivo"), F.col("_k").isNotNull().alias("known")))
    patched = overlay(leads, out.filter("known"), "message_id", ["liberado_por", "liberado_en", "liberado_motivo"])
    return out, patched


def import_sales(rows: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sale records from the back-office sheet; rows without an agent are dropped.

    The product stays as written; keyless rows get 'sale_<line>'.
    """
    s = read_sheet(rows, SALES_SHEET, SALE_SHEET_COLUMNS, own_positions=True).filter(
        F.col("agente").isNotNull() & (F.col("agente") != ""))
    time_cols = [c for c, _, _ in SALE_SHEET_COLUMNS
                 if c in {f.name for f in schemas.SALES.fields if f.dataType == schemas.TS}]
    s = s.withColumn("_times", parse_sheet_times([F.col(c) for c in time_cols] + [F.col("_created"),
                                                                                  F.col("_closed")], tz))
    vals: dict[str, Column] = {}
    for col, _, _ in SALE_SHEET_COLUMNS:
        if col.startswith("_"):
            continue
        vals[col] = F.col("_times")[time_cols.index(col)] if col in time_cols else F.col(col)
    vals["message_id"] = F.coalesce(blank_to_null(F.col("message_id")),
                                    F.concat(F.lit("sale_"), F.col("file_row").cast("string")))
    created = F.col("_times")[len(time_cols)]
    vals["created_at"] = F.coalesce(created, ts_lit(as_of))
    vals["updated_at"] = F.coalesce(F.col("_times")[len(time_cols) + 1], created, ts_lit(as_of))
    out = s.select("file_row", *[v.alias(k) for k, v in vals.items()])
    return conform(out, schemas.SALES, {"id": record_id(F.col("message_id"), "s")}, keep=["file_row"])


COMPARED = ["agente", "estado", "resultado"]


def reconcile_lead_sheets(rows: DataFrame, leads: DataFrame) -> DataFrame:
    """Each lead of the four lead sheets against the stored one: missing, different (and in what) or equal.

    The line that ranks highest gives the sheet's values, as when the sheets are consolidated. Of leads
    stored under one key, the one updated last is compared.
    """
    s = read_sheet(rows, LEAD_SHEETS, [("agente", ["Agente"], 19), *STATE_COLUMNS, *KEY_COLUMNS])
    estado, resultado = _status(s)
    message_id, *_ = _defaults(SNAPSHOT_AS_OF, DEFAULT_TZ)  # only the key is used
    rank = F.array_position(F.array(*map(F.lit, LEAD_SHEETS)), F.col("sheet"))
    lines = s.select(message_id.alias("message_id"), F.struct(
        rank.alias("rank"), "file_row", "sheet", "agente", estado.alias("estado"), resultado.alias("resultado")).alias("line"))
    last = lines.groupBy("message_id").agg(F.max("line").alias("line"))
    stored = leads.groupBy(F.col("message_id").alias("_key")).agg(F.max(F.struct("updated_at", *COMPARED)).alias("stored"))
    differing = F.filter(F.array(*[F.when(~F.col(f"line.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in COMPARED]), F.isnotnull)
    found = F.col("stored").isNotNull()
    joined = last.join(stored, F.col("message_id") == F.col("_key"), "left").withColumn("differing", F.when(found, differing).otherwise(F.expr("cast(array() as array<string>)")))
    status = F.when(~found, "missing").when(F.size("differing") > 0, "different").otherwise("equal")
    return joined.select("message_id", status.alias("status"), "differing", "line.sheet", "line.file_row")
