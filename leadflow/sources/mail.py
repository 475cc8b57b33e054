"""Polled mail to lead fields.

Bodies are `key=value` parts joined by `||`; some are labelled lines
(`Nombre: …`).  Parsing is a handful of JVM-side string functions per row:
split into parts, cut each at its first '=', and take the last value of each
wanted key.  Fields still missing are recovered from labelled lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import strip_ws
from leadflow.functions.times import ts_lit

# Wanted body keys (lower case) and the lead column each fills; `timestamp` is the sheet time.
MAIL_FIELDS = [
    ("nombre", "nombre"), ("linea", "linea"), ("plan", "plan"), ("tracking", "tracking"),
    ("gaid", "gaid"), ("origen", "origen"), ("url", "url"), ("equipo", "equipo"), ("utm", "utm"),
    ("horario", "horario"), ("timestamp", "timestamp_sheet"), ("documento", "documento"),
    ("compania", "compania"), ("operacion", "operacion"), ("tsource", "tsource"),
    ("modal", "modal"), ("direccion", "direccion"), ("email", "email"),
]
LEAD_FIELDS = [col for _, col in MAIL_FIELDS]
KEY_PREFIX = "gmail_"

# Labels searched in the body (any case) when a field is missing.
NAME_LABEL = r"(?iu)Nombre:\s*([^\n|]*)"
PLAN_LABEL = r"(?iu)Plan:\s*([^\n|]*)"
PHONE_LABEL = r"(?iu)(?:Línea|Linea|Teléfono|Celular):\s*([0-9\s+()\-]*)"


def mail_key(mail_id: Column) -> Column:
    """The lead key of a mail: 'gmail_' + padded Base64 of the id's UTF-8 bytes."""
    return F.concat(F.lit(KEY_PREFIX), F.base64(F.encode(mail_id, "UTF-8")))


# White space trimmed around keys and values: ASCII blanks, line breaks and the no-break space.
_BLANKS = " \t\n\x0b\f\r\xa0"


def _pair(part: Column) -> Column:
    cut = F.instr(part, "=")
    return F.struct(F.lower(F.btrim(F.substring(part, F.lit(1), cut - 1), F.lit(_BLANKS))).alias("k"),
                    F.btrim(F.substring(part, cut + 1, F.length(part)), F.lit(_BLANKS)).alias("v"))


def _parsed(mail: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct mails with the wanted fields of their `key=value||…` bodies.

    The body is split on '||', each part cut at its first '='; keys are
    trimmed and lower-cased, values trimmed; the last part with a key wins
    and an empty value is NULL.
    """
    distinct = mail.dropDuplicates(["id"]).select("id", "date", "body")
    # The last part comes first, so the first place of a key is that of its last value.
    parts = F.filter(F.split(F.coalesce("body", F.lit("")), "[|][|]"), lambda part: F.instr(part, "=") > 0)
    with_pairs = distinct.withColumn("_pairs", F.reverse(F.transform(parts, _pair)))
    value = lambda key: F.get("_pairs.v", F.array_position("_pairs.k", F.lit(key)).cast("int") - 1)
    fields = [F.nullif(value(key), F.lit("")).alias(col) for key, col in MAIL_FIELDS]
    return with_pairs.select(
        mail_key(F.col("id")).alias("message_id"), F.col("id").alias("mail_id"), *fields,
        F.coalesce(F.col("date"), ts_lit(as_of)).alias("fecha_gmail"), "body")


def parse_lead_messages(mail: DataFrame, as_of: datetime) -> DataFrame:
    """One lead record per distinct mail id: 18 fields, the message key and the mail time."""
    return _parsed(mail, as_of).drop("body")


def _label(body: Column, pattern: str) -> Column:
    return F.when(body.rlike(pattern.split("\\s*")[0]), F.regexp_extract(body, pattern, 1))


def recover_fields(parsed: DataFrame, body: str = "body") -> DataFrame:
    """Fill NULL nombre, linea and plan from labelled lines of the body.

    Name and plan run to a newline or '|' and are trimmed; the phone is the
    run of digits, blanks and '+()-' after the first phone label, reduced to
    its digits.  A phone given as key=value keeps its written form.
    """
    b = F.col(body)
    name = strip_ws(_label(b, NAME_LABEL))
    plan = strip_ws(_label(b, PLAN_LABEL))
    phone = F.regexp_replace(_label(b, PHONE_LABEL), "[^0-9]", "")
    return (parsed.withColumn("nombre", F.coalesce(F.col("nombre"), name))
                  .withColumn("linea", F.coalesce(F.col("linea"), phone))
                  .withColumn("plan", F.coalesce(F.col("plan"), plan)))


def parse_and_recover(mail: DataFrame, as_of: datetime) -> DataFrame:
    """Parsed lead records of each distinct mail, missing fields recovered from labels."""
    return recover_fields(_parsed(mail, as_of)).drop("body")
