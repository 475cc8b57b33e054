"""Sale lists and clean-ups: product groups, search, newest sales and key de-duplication."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.products import product_group
from leadflow.functions.times import local_label, rounded_seconds, ts_lit, DEFAULT_TZ
from leadflow.operators.ordering import with_position


def normalize_products(sales: DataFrame) -> DataFrame:
    """Each sale's product as stored (`raw`) and its product group."""
    return sales.select("id", F.col("producto").alias("raw"),
                        product_group(F.col("producto")).alias("producto"))


def _top(df: DataFrame, order, limit: int) -> DataFrame:
    """The first `limit` rows in `order` with their 1-based position.

    `orderBy().limit()` runs as a distributed top-k (each task keeps its own
    best `limit` rows); only those few rows are numbered in one window.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def search_sales(sales: DataFrame, q: str = "na", status: str | None = None,
                 limit: int = 200) -> DataFrame:
    """Sales whose name, key or document matches '%q%' (any case); newest `limit`, then by status."""
    pattern = f"%{q}%"
    hit = (F.col("cliente_nombre").ilike(pattern) | F.col("message_id").ilike(pattern)
           | F.col("cliente_cedula").ilike(pattern))
    rows = sales.filter(F.coalesce(hit, F.lit(False))).select(
        "id", "message_id", "cliente_nombre", "backoffice_status", "created_at")
    top = _top(rows, [F.col("created_at").desc(), F.col("id")], limit)
    if status is not None:
        top = top.filter(F.col("backoffice_status") == status)
    return top.select("position", "id", "message_id", "cliente_nombre", "backoffice_status",
                      "created_at")


def recent_sales(sales: DataFrame, limit: int = 100) -> DataFrame:
    """The newest `limit` sales overall, and per agent (a per-group top-k)."""
    order = [F.col("created_at").desc(), F.col("id")]
    base = sales.select("id", "agente", "created_at")
    overall = _top(base, order, limit).select(F.lit("all").alias("variant"), "id", "agente",
                                               "position", "created_at")
    per_agent = (base.filter(F.col("agente").isNotNull())
                 .withColumn("position", F.row_number().over(
                     Window.partitionBy("agente").orderBy(*order)).cast("long"))
                 .filter(F.col("position") <= limit)
                 .select(F.lit("agent").alias("variant"), "id", "agente", "position", "created_at"))
    return overall.unionByName(per_agent)


def latest_sales(sales: DataFrame) -> DataFrame:
    """Per agent, the newest sale of each key (NULL keys form one group), newest first."""
    best = F.min(F.struct((-F.unix_micros("created_at")).alias("k"), F.col("id"),
                          F.col("created_at")))
    groups = (sales.filter(F.col("agente").isNotNull())
              .groupBy("agente", "message_id").agg(best.alias("b"))
              .select("agente", "message_id", F.col("b.id").alias("id"),
                      F.col("b.created_at").alias("created_at")))
    ranked = with_position(groups, [F.col("created_at").desc(), F.col("id")], group=["agente"])
    return ranked.select("agente", "message_id", "id", "created_at", "position")


def dedupe_sales(sales: DataFrame) -> DataFrame:
    """Survivors of key de-duplication: the smallest id per non-NULL key, every NULL-key sale.

    `removed` counts the sales of the key that were dropped.
    """
    keyed = (sales.filter(F.col("message_id").isNotNull()).groupBy("message_id")
             .agg(F.min("id").alias("id"), (F.count(F.lit(1)) - 1).alias("removed")))
    unkeyed = sales.filter(F.col("message_id").isNull()).select(
        "id", "message_id", F.lit(0).cast("long").alias("removed"))
    return keyed.select("id", "message_id", F.col("removed").cast("long")).unionByName(unkeyed)


def without_repeated_keys(sales: DataFrame) -> DataFrame:
    """The sales table after `dedupe_sales`: all columns of the surviving rows."""
    keep = dedupe_sales(sales).select(F.col("id").alias("_keep_id"))
    return sales.join(keep, sales["id"] == keep["_keep_id"], "left_semi")


def resolve_records(keys: DataFrame, leads: DataFrame, sales: DataFrame, kinds: str = "any") -> DataFrame:
    """Look each key up as a lead first (unless `kinds='sales'`), else as a sale, else 'none'."""
    k = keys.select("message_id").filter(F.col("message_id").isNotNull()).distinct()
    counts = sales.filter(F.col("message_id").isNotNull()).groupBy(
        F.col("message_id").alias("_s_key")).agg(F.count(F.lit(1)).alias("sale_count"))
    out = k.join(counts, k["message_id"] == counts["_s_key"], "left")
    if kinds == "sales":
        out = out.withColumn("lead_id", F.lit(None).cast("string"))
    else:
        lk = leads.select(F.col("message_id").alias("_l_key"), F.col("id").alias("lead_id"))
        out = out.join(lk, out["message_id"] == lk["_l_key"], "left")
    sale_count = F.coalesce(F.col("sale_count"), F.lit(0)).cast("long")
    found = (F.when(F.col("lead_id").isNotNull(), "lead").when(sale_count > 0, "sale")
             .otherwise("none"))
    return out.select("message_id", found.alias("found"), "lead_id", sale_count.alias("sale_count"))


def recent_audit(audit: DataFrame, as_of: datetime, limit: int = 150, tz: str = DEFAULT_TZ) -> DataFrame:
    """The newest audit rows (NULL times first), with age in seconds and a local 'dd/MM HH:mm' label."""
    order = [F.col("timestamp").desc_nulls_first(), F.col("id").desc()]
    top = _top(audit.select("id", "timestamp", "actor", "action", "target"), order, limit)
    return top.select("position", "id", "actor", "action", "target",
                      rounded_seconds(F.col("timestamp"), ts_lit(as_of)).alias("age_sec"),
                      local_label(F.col("timestamp"), tz).alias("label"))
