"""Enquiries against the agents connected, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.times import MICROS_PER_SECOND, micros_between
from leadflow.operators.ordering import running_total

MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _hour_number(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")


def _hour_start(number: Column) -> Column:
    return F.timestamp_micros(number * MICROS_PER_HOUR)


def staffing_coverage(spans: DataFrame, leads: DataFrame) -> DataFrame:
    """Per clock hour with an enquiry or a connected agent: arrivals, those that met nobody, and the agents.

    An agent is connected from span_start up to, but not at, span_end; one agent's spans don't overlap.
    The number connected is a running total over starts and ends in order of time. Each hour in which an
    agent is connected adds a change of zero at its start, which carries that number over from the hour
    before.
    """
    hours = F.sequence(_hour_number(F.col("span_start")), _hour_number(F.timestamp_micros(F.unix_micros("span_end") - 1)))
    pieces = spans.select("email", "span_start", "span_end", F.explode(hours).alias("n")).select(
        "email", "n", micros_between(F.greatest("span_start", _hour_start(F.col("n"))),
                                     F.least("span_end", _hour_start(F.col("n") + 1))).alias("us"))
    # First per agent, so that an hour's distinct agents need no list.
    present = (pieces.groupBy("n", "email").agg(F.sum("us").alias("us"))
               .groupBy("n").agg(F.count(F.lit(1)).alias("agents"), F.sum("us").alias("us")))

    change = lambda rows, at, by, arrived=0: rows.select(at.alias("at"), F.lit(by).alias("change"), F.lit(arrived).alias("arrived"))
    changes = (change(spans, F.col("span_start"), 1).unionByName(change(spans, F.col("span_end"), -1))
               .unionByName(change(present, _hour_start(F.col("n")), 0))
               .unionByName(change(leads.filter(F.col("created_at").isNotNull()), F.col("created_at"), 0, 1)))
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("arrived").alias("arrived"))
    level = running_total(moments, [F.col("at")], "connected", F.col("change"))
    per_hour = level.groupBy(_hour_number(F.col("at")).alias("n")).agg(
        F.sum("arrived").alias("arrivals"), F.sum(F.when(F.col("connected") == 0, F.col("arrived")).otherwise(0)).alias("unattended"),
        F.max("connected").alias("peak_agents"))
    joined = per_hour.join(present, "n", "left").filter((F.col("arrivals") > 0) | F.col("agents").isNotNull())
    return joined.select(
        _hour_start(F.col("n")).alias("hour"), "arrivals", "unattended", F.coalesce("agents", F.lit(0)).alias("agents"), "peak_agents",
        (F.coalesce("us", F.lit(0)) / F.lit(60.0 * MICROS_PER_SECOND)).alias("connected_minutes"))
