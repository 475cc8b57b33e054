"""Back-office commands, record validation, upserts, the catalog feed and sale registration."""

from __future__ import annotations

import random
import re
from datetime import timedelta

from pyspark.sql import functions as F
from leadflow.operators import catalog as cat
from leadflow.sources.tables import read_table
from tests.builders import T0, at, table

RECORDS = "seq long, received_at timestamp, kind string, payload string"


def test_catalog_feed(spark):
    catalog = table(spark, "catalog_items", [{"id": 1, "item_type": "PLAN", "name": "a", "price": None, "active": True},
                                             {"id": 2, "item_type": "PLAN", "name": "b", "active": True}])
    rows = [(1, T0, "catalog_change", '{"op": "patch", "id": 1, "price": 10.005, "active": null}'),
            (2, T0, "catalog_change", '{"op": "delete", "id": 2}'),
            (3, T0, "catalog_change", '{"op": "patch", "id": 2, "name": "z"}'),
            (4, at(5), "catalog_change", '{"op": "insert", "id": 3, "item_type": "EQUIPO", "name": "c"}'),
            (5, T0, "catalog_change", '{"op": "patch", "id": 9, "name": "ghost"}'),
            (6, T0, "catalog_change", '{"op": "patch"')]
    out = {r.id: r for r in cat.apply_catalog_changes(catalog, spark.createDataFrame(rows, RECORDS)).collect()}
    assert sorted(out) == [1, 3]
    assert float(out[1].price) == 10.01 and out[1].active is True
    assert out[3].active is True and out[3].created_at == at(5).replace(tzinfo=None)


def _register_model(stored, records, seconds=60):
    """Sequential model: records in seq order against stored sales and earlier accepted ones."""
    def key_of(p):
        d = re.sub("[^0-9]", "", p or "")
        return d[-8:] if d else None
    keys = {s["message_id"] for s in stored if s["message_id"] is not None}
    accepted = [(s["agente"], s["cliente_telefono"], s["created_at"]) for s in stored]
    out = {}
    for r in sorted(records, key=lambda r: r["seq"]):
        k = key_of(r["cliente_telefono"])
        created = r["created_at"] or r["received_at"]
        arrival = r["received_at"]
        repeat = k is not None and r["agente"] is not None and any(
            a == r["agente"] and (p or "")[-8:] == k and arrival - timedelta(seconds=seconds) < c <= arrival
            for a, p, c in accepted)
        if repeat:
            out[r["seq"]] = "repeat_sale"
            continue
        if r["message_id"] in keys:
            out[r["seq"]] = "duplicate_key"
            continue
        out[r["seq"]] = "accepted"
        keys.add(r["message_id"])
        accepted.append((r["agente"], r["cliente_telefono"], created))
    return out
