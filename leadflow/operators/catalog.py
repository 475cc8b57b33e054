"""Catalog change feed: inserts, patches (NULL keeps the stored value) and deletes, in seq order.

Per item the last insert or delete by seq resets it; patches after that
reset set each present, non-NULL field, the last one winning.  All of it is
one partial aggregate per item id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.operators.merge import conform

PATCHABLE = ["item_type", "name", "price", "active"]


def parse_changes(changes: DataFrame) -> DataFrame:
    """(seq, received_at, op, id, item_type, name, price, active) of readable change records."""
    v = F.try_parse_json(F.col("payload"))
    c = changes.select("seq", "received_at", v.alias("_v"))
    price = F.try_variant_get("_v", "$.price", "decimal(20,6)")
    return c.select(
        "seq", "received_at",
        F.try_variant_get("_v", "$.op", "string").alias("op"),
        F.try_variant_get("_v", "$.id", "bigint").alias("id"),
        F.try_variant_get("_v", "$.item_type", "string").alias("item_type"),
        F.try_variant_get("_v", "$.name", "string").alias("name"),
        F.round(price, 2).cast("decimal(10,2)").alias("price"),
        F.try_variant_get("_v", "$.active", "boolean").alias("active"),
    ).filter(F.col("op").isin("insert", "patch", "delete") & F.col("id").isNotNull())


def apply_catalog_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    ev = parse_changes(changes)
    resets = F.when(F.col("op").isin("insert", "delete"), F.col("seq"))
    per = ev.groupBy("id").agg(
        F.max(resets).alias("_reset_seq"),
        F.max_by(F.struct("op", "item_type", "name", "price", "active", "received_at"), resets).alias("_reset"))
    after = (ev.join(per.select(F.col("id").alias("_i"), "_reset_seq"), F.col("id") == F.col("_i"))
             .filter((F.col("op") == "patch")
                     & (F.col("_reset_seq").isNull() | (F.col("seq") > F.col("_reset_seq")))))
    patches = after.groupBy("id").agg(*[
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_p_{f}") for f in PATCHABLE])
    stored = catalog.select(F.col("id").alias("_sid"), *[F.col(c).alias(f"_s_{c}") for c in
                                                         ["item_type", "name", "price", "active", "created_at"]])
    ids = (per.select("id", "_reset_seq", "_reset")
           .join(patches.withColumnRenamed("id", "_pid"), F.col("id") == F.col("_pid"), "left"))
    j = ids.join(stored, F.col("id") == F.col("_sid"), "full_outer")
    key = F.coalesce(F.col("id"), F.col("_sid"))
    inserted = F.col("_reset.op") == "insert"
    base = {
        "item_type": F.when(inserted, F.col("_reset.item_type")).otherwise(F.col("_s_item_type")),
        "name": F.when(inserted, F.col("_reset.name")).otherwise(F.col("_s_name")),
        "price": F.when(inserted, F.col("_reset.price")).otherwise(F.col("_s_price")),
        "active": F.when(inserted, F.coalesce(F.col("_reset.active"), F.lit(True))).otherwise(F.col("_s_active")),
        "created_at": F.when(inserted, F.col("_reset.received_at")).otherwise(F.col("_s_created_at")),
    }
    exists = F.when(F.col("_reset.op") == "delete", False).when(inserted, True).otherwise(F.col("_sid").isNotNull())
    out = j.filter(exists).select(
        key.alias("id"),
        *[F.coalesce(F.col(f"_p_{f}"), base[f]).alias(f) for f in PATCHABLE],
        base["created_at"].alias("created_at"))
    return conform(out, schemas.CATALOG)
