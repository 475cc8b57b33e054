"""Amounts that sales hold as text, and revenue per month, agent and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.products import product_group
from leadflow.functions.text import WHITE_SPACE, strip_ws
from leadflow.functions.times import DEFAULT_TZ, local_date
from leadflow.operators.dedup import suppress_repeat_sales


def amount(raw: Column) -> Column:
    """The amount in a text such as '$ 2.490,50'; NULL for text that holds none.

    The last mark is the decimal point if one or two digits follow it; other marks group thousands.
    """
    text = F.translate(raw, WHITE_SPACE + "$", "")
    cents = F.regexp_extract(text, "[.,]([0-9]{1,2})$", 1)
    whole = F.regexp_replace(F.regexp_replace(text, "[.,][0-9]{1,2}$", ""), "[.,]", "")
    return F.when(text.rlike("^[0-9]([.,]?[0-9]){0,17}$"), F.concat(whole, F.lit("."), F.rpad(cents, 2, "0")).try_cast("decimal(20,2)"))


def sales_revenue(sales: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local month, agent and product group: accepted sales, their revenue and prices, and unreadable amounts."""
    accepted = suppress_repeat_sales(sales).filter("accepted").select("id")
    read = sales.join(accepted, "id", "left_semi").select(
        F.trunc(local_date(F.col("created_at"), tz), "month").alias("month"), "agente", product_group(F.col("producto")).alias("producto"),
        amount(F.col("revenue")).alias("_revenue"), amount(F.col("venta_precio")).alias("_price"),
        (strip_ws(F.col("revenue")) != "").alias("_has_revenue"), (strip_ws(F.col("venta_precio")) != "").alias("_has_price"))
    unread = (F.col("_has_revenue") & F.col("_revenue").isNull()) | (F.col("_has_price") & F.col("_price").isNull())
    return read.groupBy("month", "agente", "producto").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("_revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("_price").cast("decimal(38,2)").alias("price"), F.count_if(unread).alias("unreadable"))
