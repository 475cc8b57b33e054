"""Small tables in the stored schemas for boundary tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.operators.merge import conform

T0 = datetime(2026, 11, 30, 12, 0, 0, tzinfo=timezone.utc)


def at(seconds: float = 0, minutes: float = 0, hours: float = 0) -> datetime:
    return T0 + timedelta(seconds=seconds, minutes=minutes, hours=hours)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame in the schema of stored table `name`; unlisted columns are NULL."""
    schema = schemas.TABLES[name]
    if not rows:
        return spark.createDataFrame([], schema)
    cols = sorted({k for r in rows for k in r})
    types = {f.name: f.dataType for f in schema.fields}
    part = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                 ", ".join(f"{c} {types[c].simpleString()}" for c in cols))
    defaults = {}
    if name == "leads":
        defaults = {"nocontacto_intentos": F.lit(0), "created_at": F.lit(T0), "updated_at": F.lit(T0),
                    "id": F.concat(F.lit("id-"), F.col("message_id"))}
    if name == "ventas":
        defaults = {"created_at": F.lit(T0), "updated_at": F.lit(T0)}
    return conform(part, schema, defaults)
