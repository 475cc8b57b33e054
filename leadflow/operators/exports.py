"""Leads and sales without customers' personal data, linked by codes."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.phones import phone_key
from leadflow.functions.products import product_group

#: Bytes that SHA-256 hashes at once, to which HMAC pads its key.
_HASH_BLOCK = 64


def keyed_code(text: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA-256 of a text in hex, from the two padded keys of `hmac_pads`."""
    first = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(outer, first), 256)


def hmac_pads(secret: bytes) -> tuple[bytes, bytes]:
    """The secret as HMAC puts it before the text, and before the first digest."""
    key = (hashlib.sha256(secret).digest() if len(secret) > _HASH_BLOCK else secret).ljust(_HASH_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def reporting_export(leads: DataFrame, sales: DataFrame, secret: str | bytes | None = None) -> DataFrame:
    """One row per lead and per sale with its state, agent, product and a code for the customer's phone.

    Equal phone keys have equal codes, also across both tables. A code is an HMAC under `secret`, so
    trying all phone numbers reveals nothing without it; a secret drawn here is as long as the code and is
    not kept, so that later exports can't be linked with this one. The secret comes in as a row, not as a
    literal, which keeps it out of plans and logs.
    """
    secret = secrets.token_bytes(32) if secret is None else secret.encode() if isinstance(secret, str) else secret
    if not secret:
        raise ValueError("an empty secret protects nothing")
    pads = leads.sparkSession.createDataFrame([hmac_pads(secret)], "inner binary, outer binary")  # one row
    keys = leads.filter(F.col("message_id").isNotNull()).select(F.col("message_id").alias("_key"), F.col("id").alias("lead_id"))
    rows = leads.select(
        F.lit("leads").alias("source"), "id", F.col("id").alias("lead_id"), phone_key(F.col("linea")).alias("_phone"),
        "agente", "created_at", "estado", F.lit(None).cast("string").alias("producto"))
    sold = sales.join(keys, F.col("message_id") == F.col("_key"), "left").select(
        F.lit("ventas").alias("source"), "id", "lead_id", phone_key(F.col("cliente_telefono")).alias("_phone"),
        "agente", "created_at", F.col("backoffice_status").alias("estado"), product_group(F.col("producto")).alias("producto"))
    coded = rows.unionByName(sold).crossJoin(F.broadcast(pads))
    return coded.select("source", "id", "lead_id", keyed_code(F.col("_phone"), F.col("inner"), F.col("outer")).alias("customer"),
                        "agente", "created_at", "estado", "producto")
