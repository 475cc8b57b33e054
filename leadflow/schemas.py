"""Fixed schemas of the stored tables and of the command feeds.

Tables are always read with these schemas, never inferred, so a scan of
`leads` that needs three columns reads three columns and an exported file
with a missing column fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, I, L, B = T.StringType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.BooleanType()

# Lead columns in stored order: 37 strings, 8 times, the attempt counter.
LEAD_STRINGS = (
    "id message_id nombre linea plan estado agente agente_original resultado reagendar_tipo "
    "sla_asignacion notas minutos_asignacion seguimiento_tomado_por liberado_por liberado_motivo "
    "error tracking gaid cantidad_ventas origen url equipo utm horario timestamp_sheet documento "
    "compania operacion tsource modal direccion email tip_tipo tip_resultado tip_motivo tip_submotivo"
).split()
LEAD_TIMES = (
    "fecha_gmail fecha_asignacion rellamar_en fecha_cierre seguimiento_tomado_en liberado_en "
    "created_at updated_at"
).split()

# Sale columns in stored order: 74 strings, then 10 times.
SALE_STRINGS = (
    "id message_id agente linea horario timestamp_sheet origen url equipo utm producto tipo_venta "
    "tipo_venta_original suptipo_reco tip_tipo tip_resultado tip_motivo tip_submotivo cliente_gmail "
    "cliente_vendedor cliente_nombre cliente_cedula cliente_email cliente_nacimiento cliente_telefono "
    "dir_depto dir_loc dir_ciudad dir_barrio dir_calle dir_puerta dir_tipo dir_apto dir_esq1 dir_esq2 "
    "venta_plan venta_vigencia venta_clc venta_llevaequipo venta_equipo venta_pago venta_precio "
    "venta_cuotas dg_solicita dg_importe dg_corresponde cobro_importe cobro_motivo cobro_linkemail "
    "valor_plan valor_telefono revenue revenuedolar envio_tipo envio_detalles link_enviado nombre_link "
    "plateran_cargado plateran_so estado_pedido controldoc_subido controldoc_estado porta_nip "
    "vendedor_comentarios vendedor_comentarios_por backoffice_status backoffice_sub_status "
    "backoffice_agent backoffice_notas bo_procesado_cancelado bo_subtipo_venta bo_columna1 "
    "bo_seguimiento bo_seguimiento_interaccion"
).split()
SALE_TIMES = (
    "fecha vendedor_comentarios_at backoffice_at bo_email_enviado_at bo_fecha_preventa "
    "bo_fecha_proceso bo_fecha_cancelado bo_fecha_generic created_at updated_at"
).split()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEADS = _struct([(c, S) for c in LEAD_STRINGS] + [(c, TS) for c in LEAD_TIMES]
                + [("nocontacto_intentos", I)])
SALES = _struct([(c, S) for c in SALE_STRINGS] + [(c, TS) for c in SALE_TIMES])
AGENTS = _struct([("email", S), ("estado", S), ("last_seen", TS), ("max_leads", I),
                  ("last_assigned", TS), ("updated_at", TS), ("role", S)])
AUDIT = _struct([("id", L), ("timestamp", TS), ("actor", S), ("action", S), ("target", S),
                 ("details", S)])
CATALOG = _struct([("id", L), ("item_type", S), ("name", S), ("price", T.DecimalType(10, 2)),
                   ("active", B), ("created_at", TS)])
MAIL = _struct([("id", S), ("date", TS), ("subject", S), ("body", S), ("received_at", TS)])
LEAD_UPDATES = _struct([("seq", L), ("event_ts", TS), ("actor", S), ("message_id", S),
                        ("estado", S), ("resultado", S), ("reagendar_tipo", S), ("tip_tipo", S),
                        ("tip_resultado", S), ("tip_motivo", S), ("tip_submotivo", S),
                        ("rellamar_en", TS), ("nocontacto_intentos", I), ("sale_data", S)])
LEAD_ACTIONS = _struct([("seq", L), ("event_ts", TS), ("actor", S), ("kind", S),
                        ("message_id", S), ("agent_email", S), ("motivo", S), ("nombre", S),
                        ("linea", S), ("plan", S)])
SALE_ACTIONS = _struct([("seq", L), ("event_ts", TS), ("actor", S), ("kind", S),
                        ("message_id", S), ("notes", S), ("comment", S), ("fields", S)])
AGENT_EVENTS = _struct([("seq", L), ("event_ts", TS), ("actor", S), ("email", S), ("kind", S),
                        ("login", B), ("estado", S), ("role", S), ("max_leads", I)])
API_RECORDS = _struct([("seq", L), ("received_at", TS), ("kind", S), ("payload", S)])
SHEET_ROWS = _struct([("sheet", S), ("file_row", L), ("cells", T.ArrayType(S))])

# Stored table name -> schema.  `ventas` and `catalog_items` keep their stored names.
TABLES = {
    "leads": LEADS,
    "ventas": SALES,
    "agents": AGENTS,
    "audit_logs": AUDIT,
    "catalog_items": CATALOG,
    "mail_messages": MAIL,
    "lead_updates": LEAD_UPDATES,
    "lead_actions": LEAD_ACTIONS,
    "sale_actions": SALE_ACTIONS,
    "agent_events": AGENT_EVENTS,
    "api_records": API_RECORDS,
    "sheet_rows": SHEET_ROWS,
}
