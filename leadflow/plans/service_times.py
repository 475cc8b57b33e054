"""Jobs on service quality over a folder of stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadflow.functions.times import DEFAULT_TZ, utc
from leadflow.operators import service_times as st
from leadflow.operators import staffing
from leadflow.sources.tables import read_table
from leadflow.streaming.jobs import stream_presence


def response_times(spark: SparkSession, tables: str) -> DataFrame:
    """Per agent, the distribution of minutes from assignment to the first call outcome."""
    return st.response_times(read_table(spark, tables, "leads"), read_table(spark, tables, "lead_updates"))


RESPONSE_TIMES_SQL = """
WITH a AS (SELECT id, agente, (SELECT epoch_us(min(u.event_ts)) FROM lead_updates u
    WHERE u.message_id = l.message_id AND u.event_ts >= l.fecha_asignacion) - epoch_us(fecha_asignacion) AS us
  FROM leads l WHERE agente IS NOT NULL AND fecha_asignacion IS NOT NULL),
m AS (SELECT agente, us / 60000000.0 AS m FROM a)
SELECT agente, count(*) AS assigned, count(m) AS answered, min(m) AS min_minutes, quantile_cont(m, 0.25) AS p25,
  quantile_cont(m, 0.5) AS p50, quantile_cont(m, 0.75) AS p75, quantile_cont(m, 0.9) AS p90, max(m) AS max_minutes
FROM m GROUP BY agente
"""


def callback_punctuality(spark: SparkSession, tables: str, as_of: datetime | None = None) -> DataFrame:
    """Promised call-backs with what became of them."""
    return st.callback_punctuality(read_table(spark, tables, "leads"), read_table(spark, tables, "lead_updates"),
                                   utc(as_of))


def customer_history(spark: SparkSession, tables: str) -> DataFrame:
    """One record per customer phone across leads and sales."""
    return st.customer_history(read_table(spark, tables, "leads"), read_table(spark, tables, "ventas"))


def agent_connected_minutes(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per agent and local day, minutes connected and leads handled."""
    return st.agent_connected_minutes(stream_presence(spark, tables), read_table(spark, tables, "leads"),
                                      read_table(spark, tables, "lead_updates"), tz)


def staffing_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Hour by hour, the enquiries that arrived against the agents connected."""
    return staffing.staffing_coverage(stream_presence(spark, tables), read_table(spark, tables, "leads"))
