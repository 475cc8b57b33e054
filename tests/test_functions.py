"""Column helpers at their boundaries: product groups and conversion rounding."""

from __future__ import annotations

from pyspark.sql import functions as F
from leadflow.operators.reports import conversion_rate


def test_conversion_rounds_exact_halves_to_even(spark):
    df = spark.createDataFrame([(1, 15), (0, 0), (1, 7), (3, 5), (2, 1)], "sales_today long, no_sales_today long")
    got = [r.conversion for r in conversion_rate(df).collect()]
    assert got == [6.2, 0.0, 12.5, 37.5, 66.7]


def test_keyless_sales_collapse_in_latest_but_survive_dedupe(spark):
    from leadflow.operators.sales import dedupe_sales, latest_sales
    from tests.builders import at, table
    sales = table(spark, "ventas", [
        {"id": "s1", "agente": "a@x", "message_id": None, "created_at": at(1)},
        {"id": "s2", "agente": "a@x", "message_id": None, "created_at": at(2)},
        {"id": "s3", "agente": "a@x", "message_id": "k", "created_at": at(3)},
        {"id": "s0", "agente": "b@x", "message_id": "k", "created_at": at(0)}])
    latest = {(r.agente, r.message_id, r.id, r.position) for r in latest_sales(sales).collect()}
    assert latest == {("a@x", None, "s2", 2), ("a@x", "k", "s3", 1), ("b@x", "k", "s0", 1)}
    kept = sorted((r.id, r.removed) for r in dedupe_sales(sales).collect())
    assert kept == [("s0", 1), ("s1", 0), ("s2", 0)]
