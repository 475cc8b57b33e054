"""Mail intake: store each message key once, in arrival order, and report every arrival.

Arrivals are the distinct (mail id, received_at) rows.  The first arrival
of a key the lead table does not hold is inserted as a queued lead; every
other arrival is a duplicate and changes nothing.  The first arrival per
mail is found with a partial aggregate (a mail polled many times costs one
row per task), so no hot key is sent to one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.operators.merge import conform, record_id
from leadflow.operators.worklists import NEW
from leadflow.sources.mail import LEAD_FIELDS, mail_key, parse_and_recover

INSERTED, DUPLICATE = "inserted", "duplicate"


def arrivals(mail: DataFrame) -> DataFrame:
    """Distinct (mail_id, received_at) arrivals with their message key."""
    return (mail.select(F.col("id").alias("mail_id"), "received_at").dropDuplicates()
            .withColumn("message_id", mail_key(F.col("mail_id"))))


def ingest_leads(leads: DataFrame, mail: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Return (outcomes, inserted lead rows in the stored schema).

    outcomes: one row per arrival with 'inserted' or 'duplicate'.
    """
    arr = arrivals(mail)
    firsts = arr.groupBy("mail_id", "message_id").agg(F.min("received_at").alias("first_at"))
    known = leads.select(F.col("message_id").alias("_known"))
    new_keys = firsts.join(known, F.col("message_id") == F.col("_known"), "left_anti")
    outcome_keys = new_keys.select(F.col("mail_id").alias("_m"), F.col("first_at").alias("_f"))
    outcomes = (arr.join(outcome_keys, (F.col("mail_id") == F.col("_m"))
                         & (F.col("received_at") == F.col("_f")), "left")
                .select("mail_id", "received_at", "message_id",
                        F.when(F.col("_m").isNotNull(), INSERTED).otherwise(DUPLICATE).alias("outcome")))
    parsed = parse_and_recover(mail, as_of)
    rows = (parsed.join(new_keys.select(F.col("mail_id").alias("_m"), "first_at"),
                        F.col("mail_id") == F.col("_m"))
            .select("message_id", *LEAD_FIELDS, "fecha_gmail",
                    F.col("first_at").alias("created_at"), F.col("first_at").alias("updated_at")))
    inserted = conform(rows, schemas.LEADS, {
        "id": record_id(F.col("message_id")),
        "estado": F.lit(NEW),
        "nocontacto_intentos": F.lit(0),
    })
    return outcomes, inserted
