"""Report jobs over a folder of stored tables.

Each job takes `(spark, tables)` — the folder holding `<table>.parquet` —
plus keyword parameters, reads what it needs with fixed schemas, and returns
a lazy DataFrame.  The `*_SQL` constants state the same results in plain SQL
over views named after the tables, for the default parameters; the tests run
them in DuckDB against the Spark results.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadflow.functions.times import DEFAULT_TZ, utc
from leadflow.operators import agents as ag
from leadflow.operators import reports as rp
from leadflow.operators import sales as sl
from leadflow.operators import worklists as wl
from leadflow.sources.tables import read_table, save_snapshot

AS_OF_SQL = "TIMESTAMPTZ '2026-12-01 02:59:59+00'"
TODAY_START_SQL = "TIMESTAMPTZ '2026-11-30 03:00:00+00'"
TODAY_END_SQL = "TIMESTAMPTZ '2026-12-01 03:00:00+00'"
LOCAL_DAY_SQL = ("CAST(DATE '1970-01-01' + CAST(floor((epoch_us({c}) - 10800000000) / 86400000000) "
                 "AS INTEGER) AS DATE)")


def _sql(text: str) -> str:
    return (text.replace("{AS_OF}", AS_OF_SQL).replace("{START}", TODAY_START_SQL)
            .replace("{END}", TODAY_END_SQL))


def daily_queue(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ,
                view_name: str | None = "vw_daily_queue") -> DataFrame:
    """Leads per local creation day with current-state counts; also published as a temp view."""
    out = rp.daily_queue(read_table(spark, tables, "leads"), tz)
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


DAILY_QUEUE_SQL = _sql(f"""
SELECT {LOCAL_DAY_SQL.format(c='created_at')} AS dia, count(*) AS total_leads,
  count(*) FILTER (WHERE estado = 'NUEVO' AND agente IS NULL) AS sin_asignar,
  count(*) FILTER (WHERE estado = 'ASIGNADO') AS asignados,
  count(*) FILTER (WHERE estado = 'SEGUIMIENTO') AS seguimiento,
  count(*) FILTER (WHERE resultado = 'VENTA') AS ventas
FROM leads GROUP BY 1 ORDER BY 1 DESC
""")


def free_queue(spark: SparkSession, tables: str) -> DataFrame:
    """The allocation queue: unowned queued leads, oldest mail first."""
    return wl.free_queue(read_table(spark, tables, "leads"))


FREE_QUEUE_SQL = """
SELECT row_number() OVER (ORDER BY fecha_gmail ASC NULLS LAST, message_id) AS position,
  message_id, fecha_gmail
FROM leads WHERE estado = 'NUEVO' AND agente IS NULL
"""


def open_leads(spark: SparkSession, tables: str, as_of: datetime | None = None) -> DataFrame:
    """Each agent's open leads with whole minutes held."""
    return wl.open_leads(read_table(spark, tables, "leads"), utc(as_of))


OPEN_LEADS_SQL = _sql("""
SELECT agente,
  row_number() OVER (PARTITION BY agente ORDER BY fecha_asignacion ASC NULLS LAST, message_id) AS position,
  message_id, fecha_asignacion,
  CAST(trunc(sign(d) * floor((abs(d) + 500000) / 1000000) / 60) AS INTEGER) AS minutes_held
FROM (SELECT *, epoch_us({AS_OF}) - epoch_us(fecha_asignacion) AS d FROM leads)
WHERE estado = 'ASIGNADO' AND agente IS NOT NULL
""")


def followups_by_owner(spark: SparkSession, tables: str, as_of: datetime | None = None) -> DataFrame:
    """Follow-ups by current owner and call-back time, flagging those due."""
    return wl.followups_by_owner(read_table(spark, tables, "leads"), utc(as_of))


FOLLOWUPS_BY_OWNER_SQL = _sql("""
SELECT agente,
  row_number() OVER (PARTITION BY agente ORDER BY rellamar_en ASC NULLS LAST, message_id) AS position,
  message_id, rellamar_en, rellamar_en <= {AS_OF} AS due_now
FROM leads WHERE estado = 'SEGUIMIENTO' AND agente IS NOT NULL
""")


def followups_by_original_agent(spark: SparkSession, tables: str) -> DataFrame:
    """Dated follow-ups grouped by their first owner."""
    return wl.followups_by_original_agent(read_table(spark, tables, "leads"))


FOLLOWUPS_BY_ORIGINAL_AGENT_SQL = """
SELECT agente_original,
  row_number() OVER (PARTITION BY agente_original ORDER BY rellamar_en, message_id) AS position,
  message_id, rellamar_en
FROM leads WHERE estado = 'SEGUIMIENTO' AND agente_original IS NOT NULL AND rellamar_en IS NOT NULL
"""


def followups_today(spark: SparkSession, tables: str, as_of: datetime | None = None,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """Follow-ups due on today's local date."""
    return wl.followups_today(read_table(spark, tables, "leads"), utc(as_of), tz)


FOLLOWUPS_TODAY_SQL = _sql("""
SELECT row_number() OVER (ORDER BY rellamar_en, message_id) AS position, message_id, agente, rellamar_en
FROM leads WHERE estado = 'SEGUIMIENTO' AND rellamar_en >= {START} AND rellamar_en < {END}
""")


def stuck_leads(spark: SparkSession, tables: str, as_of: datetime | None = None,
                minutes: int = 15) -> DataFrame:
    """Open leads held longer than the limit, longest first."""
    return wl.stuck_leads(read_table(spark, tables, "leads"), utc(as_of), minutes)


STUCK_LEADS_SQL = _sql("""
SELECT row_number() OVER (ORDER BY minutes_held DESC, message_id) AS position,
  message_id, agente, fecha_asignacion, minutes_held
FROM (SELECT *, (epoch_us({AS_OF}) - epoch_us(fecha_asignacion)) / 60000000.0 AS minutes_held FROM leads)
WHERE estado = 'ASIGNADO' AND fecha_asignacion < {AS_OF} - INTERVAL 15 MINUTE
""")


def sla_breaches(spark: SparkSession, tables: str, as_of: datetime | None = None,
                 tz: str = DEFAULT_TZ) -> DataFrame:
    """Breaches of the four screen-specific service-level rules."""
    return wl.sla_breaches(read_table(spark, tables, "leads"), utc(as_of), tz)


SLA_BREACHES_SQL = _sql("""
SELECT 'dashboard' AS rule, message_id, CAST(NULL AS VARCHAR) AS agente FROM leads
  WHERE estado = 'NUEVO' AND created_at >= {START} AND created_at < {END}
    AND created_at < {AS_OF} - INTERVAL 5 MINUTE
UNION ALL SELECT 'portal', message_id, NULL FROM leads
  WHERE estado = 'NUEVO' AND created_at >= {START} AND created_at < {AS_OF} - INTERVAL 15 MINUTE
UNION ALL SELECT 'seller', message_id, NULL FROM leads
  WHERE estado = 'NUEVO' AND agente IS NULL AND created_at >= {START}
    AND created_at < {AS_OF} - INTERVAL 5 MINUTE
UNION ALL SELECT 'agent', message_id, NULL FROM leads
  WHERE estado = 'NUEVO' AND created_at >= {START} AND created_at < {AS_OF} - INTERVAL 5 MINUTE
UNION ALL SELECT 'agent', message_id, agente FROM leads
  WHERE estado = 'ASIGNADO' AND agente IS NOT NULL AND updated_at >= {START}
    AND updated_at < {AS_OF} - INTERVAL 15 MINUTE
""")


def backoffice_pending(spark: SparkSession, tables: str) -> DataFrame:
    """Sales waiting for back-office loading, oldest first."""
    return wl.backoffice_pending(read_table(spark, tables, "ventas"))


BACKOFFICE_PENDING_SQL = """
SELECT row_number() OVER (ORDER BY created_at, id) AS position, id, message_id, agente, created_at
FROM ventas WHERE backoffice_status IS NULL OR backoffice_status = 'Pendiente de carga'
"""


def catalog_listing(spark: SparkSession, tables: str, active_only: bool = False) -> DataFrame:
    """The catalog of plans and handsets by type and name."""
    return wl.catalog_listing(read_table(spark, tables, "catalog_items"), active_only)


CATALOG_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY item_type, name, id) AS position, id, item_type, name, price, active
FROM catalog_items
"""


def queue_depth(spark: SparkSession, tables: str, as_of: datetime | None = None,
                tz: str = DEFAULT_TZ) -> DataFrame:
    """Queue size under each screen's definition."""
    return rp.queue_depth(read_table(spark, tables, "leads"), utc(as_of), tz)


QUEUE_DEPTH_SQL = _sql("""
SELECT 'dashboard' AS rule, count(*) FILTER (WHERE estado = 'NUEVO' AND created_at >= {START}
  AND created_at < {END}) AS queue FROM leads
UNION ALL SELECT 'portal', count(*) FILTER (WHERE estado = 'NUEVO') FROM leads
UNION ALL SELECT 'seller', count(*) FILTER (WHERE estado = 'NUEVO' AND agente IS NULL
  AND created_at >= {START}) FROM leads
UNION ALL SELECT 'agent', count(*) FILTER (WHERE estado = 'NUEVO' AND agente IS NULL) FROM leads
""")


def agent_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Every agent with its open leads and room left."""
    out = ag.agent_workload(read_table(spark, tables, "agents"), read_table(spark, tables, "leads"))
    return out.select("email", "estado", "max_leads", "open_leads", "room")


_OPEN_COUNTS_SQL = """(SELECT agente, count(*) AS n FROM leads WHERE estado = 'ASIGNADO'
  AND agente IS NOT NULL GROUP BY agente)"""

AGENT_WORKLOAD_SQL = f"""
SELECT a.email, a.estado, a.max_leads, coalesce(o.n, 0) AS open_leads,
  a.max_leads - coalesce(o.n, 0) AS room
FROM agents a LEFT JOIN {_OPEN_COUNTS_SQL} o ON o.agente = a.email
"""


def eligible_agents(spark: SparkSession, tables: str, as_of: datetime | None = None,
                    seconds: int = 90) -> DataFrame:
    """Agents eligible for allocation ('assign') and for the coordinator's list ('list')."""
    out = ag.eligible_agents(read_table(spark, tables, "agents"), read_table(spark, tables, "leads"),
                             utc(as_of), seconds)
    return out.select("variant", "email", "open_leads", "max_leads", "room")


ELIGIBLE_AGENTS_SQL = _sql(f"""
WITH w AS (SELECT a.*, coalesce(o.n, 0) AS open_leads FROM agents a
  LEFT JOIN {_OPEN_COUNTS_SQL} o ON o.agente = a.email
  WHERE a.estado = 'ACTIVO' AND a.last_seen IS NOT NULL)
SELECT 'assign' AS variant, email, open_leads, max_leads, max_leads - open_leads AS room FROM w
  WHERE open_leads < max_leads AND last_seen >= {{AS_OF}} - INTERVAL 90 SECOND
UNION ALL
SELECT 'list', email, open_leads, max_leads, max_leads - open_leads FROM w
  WHERE open_leads < max_leads AND last_seen > {{AS_OF}} - INTERVAL 90 SECOND
""")

_ROUNDED_SQL = ("CAST(sign(epoch_us({{AS_OF}}) - epoch_us({c})) * "
                "floor((abs(epoch_us({{AS_OF}}) - epoch_us({c})) + 500000) / 1000000) AS BIGINT)")


def agent_board(spark: SparkSession, tables: str, as_of: datetime | None = None) -> DataFrame:
    """The coordinator's agent board."""
    return ag.agent_board(read_table(spark, tables, "agents"), read_table(spark, tables, "leads"),
                          utc(as_of))


AGENT_BOARD_SQL = _sql(f"""
SELECT row_number() OVER (ORDER BY a.estado DESC, a.last_seen DESC NULLS FIRST, a.email) AS position,
  a.email, a.estado, a.max_leads, coalesce(o.n, 0) AS open_leads,
  {_ROUNDED_SQL.format(c='a.last_seen')} AS last_seen_ago_sec,
  {_ROUNDED_SQL.format(c='a.last_assigned')} AS last_assigned_ago_sec
FROM agents a LEFT JOIN {_OPEN_COUNTS_SQL} o ON o.agente = a.email
""")


def user_roster(spark: SparkSession, tables: str, as_of: datetime | None = None) -> DataFrame:
    """The administrator's user list."""
    return ag.user_roster(read_table(spark, tables, "agents"), utc(as_of))


USER_ROSTER_SQL = _sql(f"""
SELECT row_number() OVER (ORDER BY role DESC NULLS FIRST, email) AS position, email, role, estado,
  max_leads, s AS seen_ago_sec, coalesce(s < 90, false) AS connected
FROM (SELECT *, {_ROUNDED_SQL.format(c='last_seen')} AS s FROM agents)
""")


def screen_agents(spark: SparkSession, tables: str, domain: str = "@ventas.example") -> DataFrame:
    """Normalized agent emails with domain and back-office flags."""
    return ag.screen_agents(read_table(spark, tables, "agents"), domain)


SCREEN_AGENTS_SQL = r"""
SELECT email, lower(regexp_replace(email, '^[\s\xa0]+|[\s\xa0]+$', '', 'g')) AS email_norm,
  coalesce(ends_with(lower(regexp_replace(email, '^[\s\xa0]+|[\s\xa0]+$', '', 'g')), '@ventas.example'), false)
    AS in_domain,
  coalesce(role IN ('COORD', 'ADMIN'), false) AS back_office
FROM agents
"""


def agent_stats(spark: SparkSession, tables: str, as_of: datetime | None = None,
                tz: str = DEFAULT_TZ) -> DataFrame:
    """Per-agent counters of the agent screen."""
    return ag.agent_stats(read_table(spark, tables, "agents"), read_table(spark, tables, "leads"),
                          read_table(spark, tables, "ventas"), utc(as_of), tz)


AGENT_STATS_SQL = _sql("""
SELECT a.email,
  (SELECT count(*) FROM leads WHERE estado = 'NUEVO' AND agente IS NULL) AS queue,
  (SELECT count(*) FROM leads l WHERE l.agente = a.email AND l.estado = 'ASIGNADO') AS open_leads,
  (SELECT count(*) FROM leads WHERE estado = 'NUEVO' AND created_at >= {START}
     AND created_at < {AS_OF} - INTERVAL 5 MINUTE)
  + (SELECT count(*) FROM leads l WHERE l.agente = a.email AND l.estado = 'ASIGNADO'
     AND l.updated_at >= {START} AND l.updated_at < {AS_OF} - INTERVAL 15 MINUTE) AS breaches,
  (SELECT count(*) FROM leads l WHERE l.agente = a.email AND l.estado = 'SEGUIMIENTO'
     AND (l.rellamar_en IS NULL OR (l.rellamar_en >= {START} AND l.rellamar_en < {END}))) AS followups,
  (SELECT count(*) FROM ventas v WHERE v.agente = a.email AND v.created_at >= {START}
     AND v.created_at < {END}) AS sales_today
FROM agents a
""")


def agent_snapshot(spark: SparkSession, tables: str, as_of: datetime | None = None,
                   tz: str = DEFAULT_TZ) -> DataFrame:
    """Start-up view of the portal and seller screens per agent."""
    return ag.agent_snapshot(read_table(spark, tables, "agents"), read_table(spark, tables, "leads"),
                             utc(as_of), tz)


AGENT_SNAPSHOT_SQL = _sql("""
WITH lists AS (
  SELECT agente, list(message_id ORDER BY fecha_asignacion ASC NULLS LAST, message_id) AS ids
  FROM leads WHERE estado = 'ASIGNADO' AND agente IS NOT NULL GROUP BY agente),
g AS (SELECT
  count(*) FILTER (WHERE estado = 'NUEVO') AS pq,
  count(*) FILTER (WHERE estado = 'NUEVO' AND created_at >= {START}
    AND created_at < {AS_OF} - INTERVAL 15 MINUTE) AS pb,
  count(*) FILTER (WHERE estado = 'NUEVO' AND agente IS NULL AND created_at >= {START}) AS sq,
  count(*) FILTER (WHERE estado = 'NUEVO' AND agente IS NULL AND created_at >= {START}
    AND created_at < {AS_OF} - INTERVAL 5 MINUTE) AS sb
  FROM leads)
SELECT 'portal' AS variant, a.email, coalesce(l.ids, []) AS open_leads, g.pq AS queue, g.pb AS breaches,
  a.estado, coalesce(a.role IN ('COORD', 'ADMIN'), false) AS back_office
FROM agents a LEFT JOIN lists l ON l.agente = a.email, g
UNION ALL
SELECT 'seller', a.email, coalesce(l.ids, []), g.sq, g.sb, NULL, NULL
FROM agents a LEFT JOIN lists l ON l.agente = a.email, g
""")


def daily_kpis(spark: SparkSession, tables: str, as_of: datetime | None = None,
               tz: str = DEFAULT_TZ) -> DataFrame:
    """The coordinator's eight counts for today."""
    return rp.daily_kpis(read_table(spark, tables, "leads"), read_table(spark, tables, "ventas"),
                         utc(as_of), tz)


_FOLLOWUP_KEYS_SQL = "(SELECT DISTINCT message_id FROM leads WHERE resultado = 'Seguimiento')"

DAILY_KPIS_SQL = _sql(f"""
SELECT
  (SELECT count(*) FROM leads WHERE estado = 'NUEVO' AND created_at >= {{START}} AND created_at < {{END}})
    AS queue_new,
  (SELECT count(*) FROM ventas WHERE created_at >= {{START}} AND created_at < {{END}}) AS sales_today,
  (SELECT count(*) FROM ventas WHERE created_at >= {{START}} AND created_at < {{END}}
     AND message_id IN {_FOLLOWUP_KEYS_SQL}) AS followup_sales_today,
  (SELECT count(*) FROM ventas WHERE backoffice_status = 'OK' AND backoffice_at >= {{START}}
     AND backoffice_at < {{END}}) AS approved_today,
  (SELECT count(*) FROM leads WHERE estado = 'CERRADO' AND updated_at >= {{START}} AND updated_at < {{END}}
     AND (resultado IS NULL OR resultado NOT IN ('Venta', 'VENTA'))) AS no_sales_today,
  (SELECT count(*) FROM leads WHERE estado = 'NUEVO' AND created_at >= {{START}} AND created_at < {{END}}
     AND created_at < {{AS_OF}} - INTERVAL 5 MINUTE) AS sla_breached,
  (SELECT count(*) FROM leads WHERE estado = 'SEGUIMIENTO' AND rellamar_en >= {{START}}
     AND rellamar_en < {{END}}) AS followups_today,
  (SELECT count(*) FROM ventas WHERE created_at >= {{START}} AND created_at < {{END}}
     AND (backoffice_status IS NULL OR backoffice_status = 'Pendiente de carga')) AS pending_backoffice
""")


def conversion_rate(spark: SparkSession, tables: str, as_of: datetime | None = None,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's conversion percentage."""
    return rp.conversion_rate(daily_kpis(spark, tables, as_of, tz))


CONVERSION_RATE_SQL = f"""
WITH k AS ({DAILY_KPIS_SQL}),
q AS (SELECT sales_today AS s, no_sales_today AS n,
  CASE WHEN sales_today + no_sales_today > 0
       THEN (sales_today * 1000) // (sales_today + no_sales_today) END AS q FROM k)
SELECT s AS sales, n AS no_sales,
  CASE WHEN s + n = 0 THEN 0.0 ELSE
    (q + CASE WHEN 2 * (s * 1000 - q * (s + n)) > s + n THEN 1
              WHEN 2 * (s * 1000 - q * (s + n)) = s + n AND q % 2 = 1 THEN 1 ELSE 0 END) / 10.0
  END AS conversion
FROM q
"""


def sales_breakdown(spark: SparkSession, tables: str, as_of: datetime | None = None,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's sales by agent and by product."""
    return rp.sales_breakdown(read_table(spark, tables, "ventas"), read_table(spark, tables, "leads"),
                              utc(as_of), tz)


SALES_BREAKDOWN_SQL = _sql(f"""
WITH t AS (SELECT v.*, v.message_id IN {_FOLLOWUP_KEYS_SQL} AND v.message_id IS NOT NULL AS f
  FROM ventas v WHERE created_at >= {{START}} AND created_at < {{END}})
SELECT 'agente' AS dimension, CASE WHEN agente IS NULL OR agente = '' THEN 'Sin agente' ELSE agente END
  AS value, count(*) AS sales, count(*) FILTER (WHERE f) AS followup_sales FROM t GROUP BY 2
UNION ALL
SELECT 'producto', CASE WHEN producto IS NULL OR producto = '' THEN 'Sin producto' ELSE producto END,
  count(*), count(*) FILTER (WHERE f) FROM t GROUP BY 2
""")


def flag_followup_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Each sale flagged when its lead's outcome is exactly 'Seguimiento'."""
    out = rp.flag_followup_sales(read_table(spark, tables, "ventas"), read_table(spark, tables, "leads"))
    return out.select("id", "message_id", "is_seguimiento")


FLAG_FOLLOWUP_SALES_SQL = f"""
SELECT id, message_id, coalesce(message_id IN {_FOLLOWUP_KEYS_SQL}, false) AS is_seguimiento FROM ventas
"""


def normalize_products(spark: SparkSession, tables: str) -> DataFrame:
    """Each sale's product group."""
    return sl.normalize_products(read_table(spark, tables, "ventas"))


NORMALIZE_PRODUCTS_SQL = r"""
WITH p AS (SELECT id, producto AS raw,
  upper(coalesce(regexp_replace(producto, '^[\s\xa0]+|[\s\xa0]+$', '', 'g'), '')) AS u FROM ventas)
SELECT id, raw, CASE
  WHEN contains(u, 'ALTA') OR contains(u, 'PORTA') THEN 'ALTAS'
  WHEN contains(u, 'RECO') THEN 'RECOS'
  WHEN contains(u, 'MIGRA') THEN 'MIGRAS'
  WHEN contains(u, 'UPSELL') OR contains(u, 'UPGRADE') THEN 'UPSELLINGS'
  ELSE 'ALTAS' END AS producto
FROM p
"""


def search_sales(spark: SparkSession, tables: str, q: str = "na", status: str | None = None,
                 limit: int = 200) -> DataFrame:
    """Back-office search over client name, key and document."""
    return sl.search_sales(read_table(spark, tables, "ventas"), q, status, limit)


SEARCH_SALES_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id) AS position, id, message_id, cliente_nombre,
  backoffice_status, created_at
FROM ventas WHERE cliente_nombre ILIKE '%na%' OR message_id ILIKE '%na%' OR cliente_cedula ILIKE '%na%'
ORDER BY created_at DESC, id LIMIT 200
"""


def recent_sales(spark: SparkSession, tables: str, limit: int = 100) -> DataFrame:
    """The newest sales overall and per agent."""
    return sl.recent_sales(read_table(spark, tables, "ventas"), limit)


RECENT_SALES_SQL = """
SELECT * FROM (SELECT 'all' AS variant, id, agente,
  row_number() OVER (ORDER BY created_at DESC, id) AS position, created_at FROM ventas)
WHERE position <= 100
UNION ALL
SELECT * FROM (SELECT 'agent', id, agente,
  row_number() OVER (PARTITION BY agente ORDER BY created_at DESC, id) AS position, created_at
  FROM ventas WHERE agente IS NOT NULL)
WHERE position <= 100
"""


def recent_audit(spark: SparkSession, tables: str, as_of: datetime | None = None,
                 limit: int = 150, tz: str = DEFAULT_TZ) -> DataFrame:
    """The newest audit rows with age and local label."""
    return sl.recent_audit(read_table(spark, tables, "audit_logs"), utc(as_of), limit, tz)


RECENT_AUDIT_SQL = _sql(f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY timestamp DESC NULLS FIRST, id DESC) AS position,
  id, actor, action, target, {_ROUNDED_SQL.format(c='timestamp')} AS age_sec,
  strftime(timestamp - INTERVAL 3 HOUR, '%d/%m %H:%M') AS label
FROM audit_logs) WHERE position <= 150
""")


def latest_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Per agent, the newest sale of each key."""
    return sl.latest_sales(read_table(spark, tables, "ventas"))


LATEST_SALES_SQL = """
WITH g AS (SELECT agente, message_id, id, created_at,
  row_number() OVER (PARTITION BY agente, message_id ORDER BY created_at DESC, id) AS k
  FROM ventas WHERE agente IS NOT NULL)
SELECT agente, message_id, id, created_at,
  row_number() OVER (PARTITION BY agente ORDER BY created_at DESC, id) AS position
FROM g WHERE k = 1
"""


def dedupe_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Survivors of removing repeated sales per key; the sales table without the others is written anew."""
    sales = read_table(spark, tables, "ventas")
    save_snapshot(spark, sl.without_repeated_keys(sales), "ventas")
    return sl.dedupe_sales(sales)


DEDUPE_SALES_SQL = """
SELECT min(id) AS id, message_id, count(*) - 1 AS removed FROM ventas
WHERE message_id IS NOT NULL GROUP BY message_id
UNION ALL SELECT id, message_id, 0 FROM ventas WHERE message_id IS NULL
"""


def resolve_records(spark: SparkSession, tables: str, kinds: str = "any") -> DataFrame:
    """Requested keys (those named by sale commands) looked up as lead, sale or none."""
    keys = read_table(spark, tables, "sale_actions")
    return sl.resolve_records(keys, read_table(spark, tables, "leads"),
                              read_table(spark, tables, "ventas"), kinds)


RESOLVE_RECORDS_SQL = """
WITH k AS (SELECT DISTINCT message_id FROM sale_actions WHERE message_id IS NOT NULL),
c AS (SELECT message_id, count(*) AS n FROM ventas GROUP BY message_id)
SELECT k.message_id,
  CASE WHEN l.id IS NOT NULL THEN 'lead' WHEN coalesce(c.n, 0) > 0 THEN 'sale' ELSE 'none' END AS found,
  l.id AS lead_id, coalesce(c.n, 0) AS sale_count
FROM k LEFT JOIN leads l ON l.message_id = k.message_id LEFT JOIN c ON c.message_id = k.message_id
"""

SQL = {
    "daily_queue": DAILY_QUEUE_SQL,
    "free_queue": FREE_QUEUE_SQL,
    "open_leads": OPEN_LEADS_SQL,
    "followups_by_owner": FOLLOWUPS_BY_OWNER_SQL,
    "followups_by_original_agent": FOLLOWUPS_BY_ORIGINAL_AGENT_SQL,
    "followups_today": FOLLOWUPS_TODAY_SQL,
    "stuck_leads": STUCK_LEADS_SQL,
    "sla_breaches": SLA_BREACHES_SQL,
    "backoffice_pending": BACKOFFICE_PENDING_SQL,
    "catalog_listing": CATALOG_LISTING_SQL,
    "queue_depth": QUEUE_DEPTH_SQL,
    "agent_workload": AGENT_WORKLOAD_SQL,
    "eligible_agents": ELIGIBLE_AGENTS_SQL,
    "agent_board": AGENT_BOARD_SQL,
    "user_roster": USER_ROSTER_SQL,
    "screen_agents": SCREEN_AGENTS_SQL,
    "agent_stats": AGENT_STATS_SQL,
    "agent_snapshot": AGENT_SNAPSHOT_SQL,
    "daily_kpis": DAILY_KPIS_SQL,
    "conversion_rate": CONVERSION_RATE_SQL,
    "sales_breakdown": SALES_BREAKDOWN_SQL,
    "flag_followup_sales": FLAG_FOLLOWUP_SALES_SQL,
    "normalize_products": NORMALIZE_PRODUCTS_SQL,
    "search_sales": SEARCH_SALES_SQL,
    "recent_sales": RECENT_SALES_SQL,
    "recent_audit": RECENT_AUDIT_SQL,
    "latest_sales": LATEST_SALES_SQL,
    "dedupe_sales": DEDUPE_SALES_SQL,
    "resolve_records": RESOLVE_RECORDS_SQL,
}


def lead_funnel(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local day and origin: received, assigned, follow-up, sold and closed leads."""
    return rp.lead_funnel(read_table(spark, tables, "leads"), tz)


LEAD_FUNNEL_SQL = f"""
SELECT {LOCAL_DAY_SQL.format(c='created_at')} AS dia, coalesce(origen, '') AS origen, count(*) AS leads,
  count(*) FILTER (WHERE agente_original IS NOT NULL OR fecha_asignacion IS NOT NULL) AS assigned,
  count(*) FILTER (WHERE estado = 'SEGUIMIENTO') AS followups,
  count(*) FILTER (WHERE resultado IN ('Venta', 'VENTA') OR estado = 'Venta') AS sold,
  count(*) FILTER (WHERE estado = 'CERRADO') AS closed,
  avg(CASE WHEN fecha_asignacion IS NOT NULL
      THEN (epoch_us(fecha_asignacion) - epoch_us(created_at)) / 60000000.0 END) AS mean_minutes_to_assign
FROM leads GROUP BY 1, 2
"""


def agent_activity(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per agent and local day: lead commands by kind and call outcomes by state."""
    return rp.agent_activity(read_table(spark, tables, "lead_actions"), read_table(spark, tables, "lead_updates"),
                             tz)


AGENT_ACTIVITY_SQL = f"""
SELECT agente, dia, activity, count(*) AS events FROM (
  SELECT actor AS agente, {LOCAL_DAY_SQL.format(c='event_ts')} AS dia, kind AS activity FROM lead_actions
  UNION ALL
  SELECT actor, {LOCAL_DAY_SQL.format(c='event_ts')}, 'outcome:' || estado FROM lead_updates
  WHERE actor IS NOT NULL)
GROUP BY 1, 2, 3
"""


def release_reasons(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Releases and rescues per agent, local week and reason."""
    return rp.release_reasons(read_table(spark, tables, "lead_actions"), tz)


RELEASE_REASONS_SQL = f"""
SELECT agente, CAST(dia - CAST((isodow(dia) - 1) AS INTEGER) AS DATE) AS semana, kind, motivo,
  count(*) AS commands
FROM (SELECT CASE WHEN kind IN ('rescue_all', 'rescue_offline') THEN agent_email ELSE actor END AS agente,
        {LOCAL_DAY_SQL.format(c='event_ts')} AS dia, kind, coalesce(motivo, '') AS motivo
      FROM lead_actions WHERE kind IN ('release', 'rescue_one', 'rescue_all', 'rescue_offline'))
GROUP BY 1, 2, 3, 4
"""

SQL.update({
    "lead_funnel": LEAD_FUNNEL_SQL,
    "agent_activity": AGENT_ACTIVITY_SQL,
    "release_reasons": RELEASE_REASONS_SQL,
})
