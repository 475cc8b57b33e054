"""Running totals and positions equal a plain window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.operators.ordering import running_aggregates, running_total, with_position


def _rows(n=5000):
    random.seed(3)
    # Made-up rows: one hot group with 40% of the rows, NULL groups, ties in time.
    return [(("hot" if random.random() < 0.4 else f"k{random.randint(0, 30)}") if random.random() > 0.05 else None,
             random.randint(0, 400), i, random.choice([None, 0, 1, 2])) for i in range(n)]


def test_running_total_and_positions(spark):
    df = spark.createDataFrame(_rows(), "g string, t int, id int, v int")
    got = running_total(df, [F.col("t"), F.col("id")], "rt", F.col("v"), ["g"])
    w = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.withColumn("rt2", F.coalesce(F.sum(F.col("v").cast("long")).over(w), F.lit(0)))
    assert {r.id: r.rt for r in got.collect()} == {r.id: r.rt2 for r in ref.collect()}
    pos = with_position(df, [F.col("t").desc(), F.col("id")])
    ref2 = df.withColumn("p", F.row_number().over(Window.orderBy(F.col("t").desc(), "id")))
    assert {r.id: r.position for r in pos.collect()} == {r.id: r.p for r in ref2.collect()}


def test_running_maxima_before_each_row(spark):
    df = spark.createDataFrame(_rows(), "g string, t int, id int, v int")
    last = F.when(F.col("v").isNotNull(), F.struct(F.col("id").alias("s"), F.col("v").alias("x")))
    got = running_aggregates(df, [F.col("id")], ["g"], [("lv", last, "max_before"), ("n", F.lit(1), "sum")])
    w = Window.partitionBy("g").orderBy("id")
    ref = df.withColumn("lv2", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("n2", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    have = {r.id: (r.lv.x if r.lv else None, r.n) for r in got.collect()}
    assert have == {r.id: (r.lv2, r.n2) for r in ref.collect()}
