"""Jobs that hold leads and sales against each other, over a folder of stored tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from leadflow.functions.times import DEFAULT_TZ, utc
from leadflow.operators import forecast, matching, people, revenue
from leadflow.operators import records as rc
from leadflow.sources.tables import read_table

# Local midnight one week before the end of the bundled snapshot tables, so that its last week can judge the forecast.
FORECAST_START = datetime(2026, 11, 24, 3, tzinfo=timezone.utc)


def reconcile_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Lost sales: leads marked sold without a stored sale, and sales whose lead is missing or not marked."""
    return matching.reconcile_sales(read_table(spark, tables, "leads"), read_table(spark, tables, "ventas"))


RECONCILE_SALES_SQL = r"""
WITH l AS (SELECT *, coalesce(estado IN ('Venta', 'VENTA'), false) OR coalesce(resultado IN ('Venta', 'VENTA'), false) AS sold,
    nullif(right(regexp_replace(linea, '[^0-9]', '', 'g'), 8), '') AS phone FROM leads),
k AS (SELECT message_id FROM l WHERE sold UNION SELECT message_id FROM ventas),
j AS (SELECT k.message_id, l.agente, l.phone, (SELECT count(*) FROM ventas v WHERE v.message_id IS NOT DISTINCT FROM k.message_id) AS sales,
    l.message_id IS NOT NULL AS known, l.sold FROM k LEFT JOIN l ON l.message_id = k.message_id),
s AS (SELECT *, CASE WHEN NOT known THEN 'no_lead' WHEN sales = 0 THEN 'lost' WHEN NOT sold THEN 'not_marked' ELSE 'equal' END AS status FROM j)
SELECT message_id, status, agente, sales, CASE WHEN status = 'lost' THEN (SELECT count(*) FROM ventas v
    WHERE nullif(right(regexp_replace(v.cliente_telefono, '[^0-9]', '', 'g'), 8), '') = s.phone) ELSE 0 END AS elsewhere FROM s
"""


def attribute_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Each sale with the enquiry that brought it, by key or else by phone."""
    return matching.attribute_sales(read_table(spark, tables, "ventas"), read_table(spark, tables, "leads"))


ATTRIBUTE_SALES_SQL = r"""
WITH l AS (SELECT *, nullif(right(regexp_replace(linea, '[^0-9]', '', 'g'), 8), '') AS phone FROM leads),
v AS (SELECT *, nullif(right(regexp_replace(cliente_telefono, '[^0-9]', '', 'g'), 8), '') AS phone FROM ventas),
c AS (SELECT v.id, v.created_at AS sold_at, l.message_id, l.origen, l.utm, l.created_at,
    CASE WHEN l.message_id = v.message_id THEN 'key' ELSE 'phone' END AS how
  FROM v JOIN l ON l.message_id = v.message_id OR (l.phone = v.phone AND l.created_at <= v.created_at)),
b AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY how, created_at DESC, message_id DESC) AS n FROM c)
SELECT v.id, coalesce(b.how, 'none') AS match, b.message_id AS lead_message_id, b.origen, b.utm,
  (epoch_us(b.sold_at) - epoch_us(b.created_at)) / 60000000.0 AS minutes
FROM v LEFT JOIN b ON b.id = v.id AND b.n = 1
"""


def lead_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Everything that happened to each stored lead, in order."""
    names = ("leads", "ventas", "lead_updates", "lead_actions", "sale_actions", "audit_logs")
    return matching.lead_timeline(*[read_table(spark, tables, name) for name in names])


LEAD_TIMELINE_SQL = """
WITH e AS (SELECT message_id, created_at AS event_at, 'leads' AS source, id AS ref, NULL AS actor, 'created' AS event FROM leads
  UNION ALL SELECT message_id, created_at, 'ventas', id, agente, 'sale' FROM ventas
  UNION ALL SELECT message_id, event_ts, 'lead_updates', seq::VARCHAR, actor, estado FROM lead_updates
  UNION ALL SELECT message_id, event_ts, 'lead_actions', seq::VARCHAR, actor, kind FROM lead_actions
  UNION ALL SELECT message_id, event_ts, 'sale_actions', seq::VARCHAR, actor, kind FROM sale_actions
  UNION ALL SELECT target, "timestamp", 'audit_logs', id::VARCHAR, actor, action FROM audit_logs)
SELECT message_id, row_number() OVER o AS step, event_at, source, ref, actor, event,
  (epoch_us(event_at) - epoch_us(lag(event_at) OVER o)) / 60000000.0 AS minutes
FROM e WHERE message_id IN (SELECT message_id FROM leads)
WINDOW o AS (PARTITION BY message_id ORDER BY event_at NULLS LAST, source, ref)
"""


def sales_revenue(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Revenue and prices per local month, agent and product."""
    return revenue.sales_revenue(read_table(spark, tables, "ventas"), tz)


def link_customers(spark: SparkSession, tables: str, ignored: Collection[str] = ()) -> DataFrame:
    """Every lead and sale with the person it belongs to."""
    return people.link_customers(read_table(spark, tables, "leads"), read_table(spark, tables, "ventas"), ignored)


def forecast_enquiries(spark: SparkSession, tables: str, start: datetime = FORECAST_START) -> DataFrame:
    """Enquiries expected in each hour of the week from `start`, next to those that came."""
    return forecast.forecast_enquiries(read_table(spark, tables, "leads"), utc(start))


def preview_lead_load(spark: SparkSession, tables: str, as_of: datetime | None = None) -> DataFrame:
    """What a bulk load of the lead records would change in stored leads; nothing is written to them."""
    records = rc.typed_records(read_table(spark, tables, "api_records"), rc.LEAD_KIND)
    return rc.preview_lead_load(read_table(spark, tables, "leads"), records, utc(as_of))
