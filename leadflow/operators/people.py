"""One person behind several phones, documents and e-mail addresses."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.phones import phone_key
from leadflow.functions.text import strip_ws
from leadflow.sources.tables import materialize


def identifiers(phone: str, document: str, email: str, ignored: Collection[str] = ()) -> Column:
    """The record's identifiers, each marked with its kind; empty and ignored ones are left out."""
    values = {"phone": phone_key(F.col(phone)), "document": F.regexp_replace(document, "[^0-9]", ""), "email": F.lower(strip_ws(F.col(email)))}
    usable = lambda value: (value != "") & ~value.isin(*ignored)
    return F.array_compact(F.array(*[F.when(usable(v), F.concat(F.lit(f"{kind}:"), v)) for kind, v in values.items()]))


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one parent and no parent has one itself."""
    ends = links.select(F.explode(F.array(F.struct(F.col("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("parent").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    return ends.groupBy("e.node").agg((F.sum("e.up") + F.max("e.down")).alias("n"), F.max("e.up").alias("up")).filter("up = 1 AND n > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, parent): every linked node but the smallest of its component, with that smallest one.

    `links` holds pairs of different nodes. Each round hangs the neighbours of a node on the smallest among
    them, first the greater neighbours, then the others, so long chains fold up within few rounds. Only
    minima are gathered per node: a node with very many neighbours needs no list of them.
    """
    spark = links.sparkSession
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).filter("node != parent").distinct()
    pairs = materialize(spark, pairs, "person_links")
    while not _is_settled(pairs):
        both = pairs.unionByName(pairs.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        least = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("least"))
        greater = pairs.select(F.col("parent").alias("node"), F.col("node").alias("other"))
        pairs = greater.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("parent")).distinct()
        pairs = materialize(spark, pairs, "person_links")
        least = pairs.groupBy("node").agg(F.min("parent").alias("least"))
        moved = pairs.join(least, "node").filter("parent != least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        pairs = materialize(spark, least.withColumnRenamed("least", "parent").unionByName(moved).distinct(), "person_links")
    return pairs


def link_customers(leads: DataFrame, sales: DataFrame, ignored: Collection[str] = ()) -> DataFrame:
    """Every lead and sale with the person it belongs to: records that share an identifier, however indirectly.

    `ignored` lists identifiers that link nothing, such as a test number: the last eight digits of a phone,
    the digits of a document, or an address in lower case. Records link their identifiers, equal links count
    once, and components are sought among identifiers, which are far fewer than records.
    """
    asked = leads.select(F.lit("leads").alias("source"), "id", identifiers("linea", "documento", "email", ignored).alias("_ids"))
    bought = sales.select(F.lit("ventas").alias("source"), "id", identifiers("cliente_telefono", "cliente_cedula", "cliente_email", ignored).alias("_ids"))
    records = materialize(leads.sparkSession, asked.unionByName(bought), "person_records")
    first = F.get("_ids", F.lit(0))
    links = records.filter(F.size("_ids") > 1).select(first.alias("a"), F.explode(F.slice("_ids", 2, 2)).alias("b"))
    roots = components(links)
    name = F.concat_ws(":", "source", "id")
    rooted = (records.select("source", "id", first.alias("_first")).join(roots, F.col("_first") == F.col("node"), "left")
              .select("source", "id", F.coalesce("parent", "_first", F.concat(F.lit("record:"), name)).alias("_root")))
    people = rooted.groupBy("_root").agg(F.min(name).alias("person"), F.count(F.lit(1)).alias("records"))
    return rooted.join(people, "_root").select("source", "id", "person", "records")
