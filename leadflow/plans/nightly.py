"""The nightly batch: all feeds of a day through five jobs, each on the tables that the last one left."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.times import DEFAULT_TZ, local_date, utc
from leadflow.operators import reports as rp
from leadflow.plans import intake, loading, sales_jobs
from leadflow.session import snapshot_path
from leadflow.sources.live import LiveTables, with_saved_rows
from leadflow.sources.tables import TableFiles, read_table

#: Each job, and whether it takes the time of the run.
STAGES = [
    (intake.mail_intake, True), (loading.bulk_load_leads, True), (sales_jobs.call_outcome_processing, True),
    (sales_jobs.register_sales, False), (sales_jobs.back_office_updates, False),
]
APPROVED = "OK"


def nightly_load(spark: SparkSession, tables: str, as_of: datetime | None = None, target: str | None = None,
                 tz: str = DEFAULT_TZ) -> DataFrame:
    """Mail, lead records, call outcomes, sales and back-office work in this order, then a report per local day.

    The tables live under `target` (see `LiveTables`), by default a new folder that starts from `tables`.
    Each stage is published as a version of its own, so a failed night can go on from the stage that
    failed. Beside the tables stand what each stage did (`<stage>_outcomes`, unknown keys included),
    rejected records with their reasons (`quarantine_lead`), mails to send (`sale_outbox`) and the report
    (`day_report`).
    """
    live = LiveTables(spark, target or snapshot_path(spark, "nightly"), tables)
    for job, timed in STAGES:
        live.run(with_saved_rows(job, f"{job.__name__}_outcomes"), **({"as_of": utc(as_of)} if timed else {}))
    return live.run(with_saved_rows(day_report, "day_report"), tz=tz)


def day_report(spark: SparkSession, tables: str | TableFiles, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local day on which a lead or sale was created: the counts of the daily queue, all sales and approved ones."""
    queue = rp.daily_queue(read_table(spark, tables, "leads"), tz)
    sales = read_table(spark, tables, "ventas").groupBy(local_date(F.col("created_at"), tz).alias("dia")).agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(F.col("backoffice_status") == APPROVED).alias("approved"))
    counts = [c for c in [*queue.columns, *sales.columns] if c != "dia"]
    return queue.join(sales, "dia", "full").select("dia", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
