"""Forecast of the enquiries in each hour of the coming week."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.times import MICROS_PER_SECOND, ts_lit

HOURS = 168
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
#: Weight of a week against the one after it, in the trend and in the spread over hours.
TREND_FADE, SPREAD_FADE = 0.8, 0.8
#: Share of the hour's own history in its expected part of a week; the rest is its day's part times its hour's part.
OWN_SHARE = 0.3


def forecast_enquiries(leads: DataFrame, start: datetime) -> DataFrame:
    """(hour, expected, actual) for the 168 hours from `start`; only leads created before it shape `expected`.

    The week's total follows a straight line through the earlier weeks' totals, recent weeks weighing more.
    It is spread over the hours as earlier weeks were. Leads are counted per hour first; all else works on
    those counts.
    """
    begin = ts_lit(start)
    offset = F.floor((F.unix_micros("created_at") - F.unix_micros(begin)) / F.lit(MICROS_PER_HOUR))
    hours = (leads.filter(F.col("created_at") < begin + F.expr(f"INTERVAL {HOURS} HOURS"))
             .groupBy(offset.alias("offset")).agg(F.count(F.lit(1)).alias("n")))
    # Weeks back from the start: 1 is the last one before it, 0 the week of the forecast.
    counts = hours.select(F.pmod("offset", F.lit(HOURS)).alias("slot"), (-F.floor(F.col("offset") / HOURS)).alias("back"), "n", "offset")
    past = counts.filter("back > 0")

    # The first week counts only if it is whole, unless there is no other.
    whole = past.agg(F.greatest(F.floor(-F.min("offset") / HOURS), F.lit(1)).alias("weeks")).filter("weeks IS NOT NULL")
    totals = (whole.select(F.explode(F.sequence(F.lit(1).cast("long"), "weeks")).alias("back"))
              .join(past.groupBy("back").agg(F.sum("n").alias("n")), "back", "left").fillna(0, "n"))
    weight = F.pow(F.lit(TREND_FADE), F.col("back") - 1)
    sums = totals.agg(F.sum(weight).alias("w"), F.sum(weight * F.col("back")).alias("x"), F.sum(weight * F.col("n")).alias("y"),
                      F.sum(weight * F.col("back") * F.col("back")).alias("xx"), F.sum(weight * F.col("back") * F.col("n")).alias("xy"),
                      F.count(F.lit(1)).alias("weeks"))
    line = F.expr("(xx * y - x * xy) / nullif(w * xx - x * x, 0)")
    total = sums.select(F.greatest(F.when(F.col("weeks") > 1, line).otherwise(F.col("y")), F.lit(0.0)).alias("total"))

    faded = past.groupBy("slot").agg(F.sum(F.col("n") * F.pow(F.lit(SPREAD_FADE), F.col("back") - 1)).alias("n"))
    slots = leads.sparkSession.range(HOURS).select(F.col("id").alias("slot"), F.floor(F.col("id") / 24).alias("day"), (F.col("id") % 24).alias("of_day"))
    spread = slots.join(faded, "slot", "left").fillna(0, "n")
    days = spread.groupBy("day").agg(F.sum("n").alias("day_n"))
    day_hours = spread.groupBy("of_day").agg(F.sum("n").alias("hour_n"))
    every = spread.agg(F.sum("n").alias("all_n"))
    part = F.lit(OWN_SHARE) * F.col("n") / F.col("all_n") + F.lit(1 - OWN_SHARE) * F.col("day_n") * F.col("hour_n") / (F.col("all_n") * F.col("all_n"))
    came = counts.filter("back = 0").select("slot", F.col("n").alias("actual"))
    # `every` and `total` have one row each.
    joined = spread.join(days, "day").join(day_hours, "of_day").join(came, "slot", "left").crossJoin(every).crossJoin(total)
    return joined.select(
        F.timestamp_micros(F.unix_micros(begin) + F.col("slot") * MICROS_PER_HOUR).alias("hour"),
        F.when(F.col("all_n") > 0, F.coalesce(F.col("total") * part, F.lit(0.0))).otherwise(F.lit(0.0)).alias("expected"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))
