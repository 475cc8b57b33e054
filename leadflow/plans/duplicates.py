"""Duplicate-check jobs: phone keys, phone repeats within 24 hours, repeat sales within 60 seconds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadflow.functions.times import utc
from leadflow.operators import dedup
from leadflow.sources.tables import read_table


def add_phone_keys(spark: SparkSession, tables: str, normalize_stored: bool = False) -> DataFrame:
    """Each lead's phone key and whether its stored text is findable by it."""
    leads = read_table(spark, tables, "leads")
    return dedup.add_phone_keys(leads, normalize_stored).select("message_id", "phone_key", "matchable")


_KEY_SQL = ("CASE WHEN regexp_replace({c}, '[^0-9]', '', 'g') <> '' "
            "THEN right(regexp_replace({c}, '[^0-9]', '', 'g'), 8) END")

ADD_PHONE_KEYS_SQL = f"""
SELECT message_id, k AS phone_key, coalesce(k IS NOT NULL AND right(linea, 8) = k, false) AS matchable
FROM (SELECT message_id, linea, {_KEY_SQL.format(c='linea')} AS k FROM leads)
"""


def flag_phone_duplicates(spark: SparkSession, tables: str, hours: float = 24,
                          normalize_stored: bool = False) -> DataFrame:
    """Leads whose phone matches a lead stored less than `hours` before them."""
    return dedup.flag_phone_duplicates(read_table(spark, tables, "leads"), hours, normalize_stored)


FLAG_PHONE_DUPLICATES_SQL = f"""
WITH k AS (SELECT message_id, created_at, {_KEY_SQL.format(c='linea')} AS key, linea FROM leads),
m AS (SELECT *, coalesce(key IS NOT NULL AND right(linea, 8) = key, false) AS ok FROM k),
c AS (SELECT a.message_id, count(b.message_id) AS n FROM m a JOIN m b
  ON a.key = b.key AND b.ok
  AND (b.created_at < a.created_at OR (b.created_at = a.created_at AND b.message_id < a.message_id))
  AND b.created_at > a.created_at - INTERVAL 24 HOUR
  GROUP BY a.message_id)
SELECT m.message_id, m.key AS phone_key, coalesce(c.n, 0) > 0 AS flagged, coalesce(c.n, 0) AS match_count
FROM m LEFT JOIN c ON c.message_id = m.message_id
"""


def phone_matches(spark: SparkSession, tables: str, as_of: datetime | None = None,
                  hours: float = 24) -> DataFrame:
    """For each lead of the last day, the other recent leads of its phone key, newest first."""
    return dedup.phone_matches(read_table(spark, tables, "leads"), utc(as_of), hours)


PHONE_MATCHES_SQL = f"""
WITH r AS (SELECT message_id, created_at, linea, {_KEY_SQL.format(c='linea')} AS key FROM leads
  WHERE created_at > TIMESTAMPTZ '2026-12-01 02:59:59+00' - INTERVAL 24 HOUR
    AND created_at <= TIMESTAMPTZ '2026-12-01 02:59:59+00'),
m AS (SELECT * FROM r WHERE key IS NOT NULL AND right(linea, 8) = key)
SELECT r.message_id, r.key AS phone_key,
  count(m.message_id) AS match_count,
  coalesce(list(m.message_id ORDER BY m.created_at DESC, m.message_id)
           FILTER (WHERE m.message_id IS NOT NULL), []) AS matches
FROM r LEFT JOIN m ON m.key = r.key AND m.message_id <> r.message_id
GROUP BY r.message_id, r.key
"""


def suppress_repeat_sales(spark: SparkSession, tables: str, seconds: float = 60) -> DataFrame:
    """Accept or reject each sale by the 60-second repeat rule, in arrival order."""
    return dedup.suppress_repeat_sales(read_table(spark, tables, "ventas"), seconds)


SQL = {
    "add_phone_keys": ADD_PHONE_KEYS_SQL,
    "flag_phone_duplicates": FLAG_PHONE_DUPLICATES_SQL,
    "phone_matches": PHONE_MATCHES_SQL,
}
