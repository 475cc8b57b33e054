"""Duplicate detection by message key and by phone number within a time window.

The phone windows are exact: a lead (or sale) is compared with every
earlier one of its phone key, never with a sample.  Counting uses running
totals over the key's timeline (see `ordering.running_total`), so a phone
number shared by a large share of all leads is split across many tasks
instead of landing in one window partition.

The 60-second sale guard is order-dependent (a rejected sale opens no
window): short bursts are decided by an in-memory fold, and groups with a
long burst by pointer doubling over "next sale at least 60 s later" links,
which is exact and never puts a burst in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.phones import matchable, phone_key
from leadflow.functions.times import MICROS_PER_SECOND, minus_seconds, ts_lit
from leadflow.operators.ordering import running_aggregates, running_total, with_position
from leadflow.sources.tables import materialize


def add_phone_keys(leads: DataFrame, normalize_stored: bool = False, phone: str = "linea") -> DataFrame:
    """Add `phone_key` (last eight digits) and `matchable` (the stored text is found by that key)."""
    key = phone_key(F.col(phone))
    return leads.withColumn("phone_key", key).withColumn(
        "matchable", matchable(F.col(phone), F.col("phone_key"), normalize_stored))


def window_matches(rows: DataFrame, seconds: float, ts: str = "ts", key: str = "phone_key",
                   rid: str = "rid", weight: str = "matchable") -> DataFrame:
    """For each row, how many earlier rows of its key, by (ts, rid), lie strictly within `seconds`.

    Only rows with `weight` true are counted.  Two running totals over the
    key's timeline give the count: matchable rows before the row, minus
    matchable rows at or before `ts - seconds` (found by a probe row placed
    after all rows of that instant).
    """
    base = rows.filter(F.col(key).isNotNull())
    data = base.select(F.col(key).alias("_k"), F.col(ts).alias("_t"), F.lit(0).alias("_kind"),
                       F.col(rid).alias("_rid"), F.col(weight).cast("int").alias("_v"))
    probes = base.select(F.col(key).alias("_k"), minus_seconds(F.col(ts), seconds).alias("_t"),
                         F.lit(1).alias("_kind"), F.col(rid).alias("_rid"), F.lit(0).alias("_v"))
    totals = running_total(data.unionByName(probes), [F.col("_t"), F.col("_kind"), F.col("_rid")],
                           "_rt", F.col("_v"), ["_k"])
    before = totals.filter("_kind = 0").select(F.col("_rid").alias("_r0"), (F.col("_rt") - F.col("_v")).alias("_before"))
    cutoff = totals.filter("_kind = 1").select(F.col("_rid").alias("_r1"), F.col("_rt").alias("_cut"))
    counts = before.join(cutoff, F.col("_r0") == F.col("_r1")).select(
        F.col("_r0").alias("_rid"), (F.col("_before") - F.col("_cut")).alias("match_count"))
    return rows.join(counts, rows[rid] == counts["_rid"], "left").drop("_rid").withColumn(
        "match_count", F.coalesce(F.col("match_count"), F.lit(0)).cast("long"))


def flag_phone_duplicates(leads: DataFrame, hours: float = 24, normalize_stored: bool = False,
                          arrival: str = "created_at") -> DataFrame:
    """Flag leads whose phone key matches a matchable lead that arrived less than `hours` earlier.

    Arrival order is (`arrival`, message_id); flagged leads are kept.
    """
    keyed = add_phone_keys(leads.select("message_id", "linea", arrival), normalize_stored)
    rows = keyed.select(F.col("message_id").alias("rid"), "message_id", "phone_key", "matchable",
                        F.col(arrival).alias("ts"))
    counted = window_matches(rows, hours * 3600)
    return counted.select("message_id", "phone_key", (F.col("match_count") > 0).alias("flagged"),
                          "match_count")


def _recent_history(stored: DataFrame, new: DataFrame, span: float, normalize_stored: bool, arrival: str) -> DataFrame:
    """`new` leads (`fresh`) and the earlier ones that they may repeat, as rows of a phone timeline.

    Only leads of the new rows' phone keys, created within `span` seconds before
    the earliest new row up to the latest, take part, so the cost follows
    the new rows and their keys' recent history, not the whole table.
    """
    part = lambda leads, fresh: add_phone_keys(leads.select("message_id", "linea", arrival), normalize_stored) \
        .withColumn("fresh", F.lit(fresh))
    bounds = (part(new, True).filter(F.col("phone_key").isNotNull()).groupBy(F.col("phone_key").alias("_bk"))
              .agg(F.min(arrival).alias("_lo"), F.max(arrival).alias("_hi")))
    context = part(stored, False).unionByName(part(new, True)).join(
        bounds, (F.col("phone_key") == F.col("_bk"))
        & (F.col(arrival) > minus_seconds(F.col("_lo"), span)) & (F.col(arrival) <= F.col("_hi")))
    return context.select(F.col("message_id").alias("rid"), "message_id", "phone_key", "matchable",
                          F.col(arrival).alias("ts"), "fresh")


def flag_new_leads(stored: DataFrame, new: DataFrame, hours: float = 24, normalize_stored: bool = False,
                   arrival: str = "created_at") -> DataFrame:
    """`flag_phone_duplicates` for the rows of `new` only, against `stored` plus `new`."""
    span = hours * 3600
    rows = _recent_history(stored, new, span, normalize_stored, arrival)
    counted = window_matches(rows, span).select(F.col("message_id").alias("_cm"), "match_count")
    fresh = add_phone_keys(new.select("message_id", "linea", arrival), normalize_stored)
    out = fresh.join(counted, F.col("message_id") == F.col("_cm"), "left")
    n = F.coalesce(F.col("match_count"), F.lit(0)).cast("long")
    return out.select("message_id", "phone_key", (n > 0).alias("flagged"), n.alias("match_count"))


def repeated_new_leads(stored: DataFrame, new: DataFrame, hours: float = 24, normalize_stored: bool = False,
                       arrival: str = "created_at") -> DataFrame:
    """(message_id) of the new leads that `flag_new_leads` flags.

    The latest matchable lead before a row tells whether any is recent enough, so nothing is counted.
    """
    span = hours * 3600
    rows = _recent_history(stored, new, span, normalize_stored, arrival)
    seen = running_aggregates(rows, [F.col("ts"), F.col("rid")], ["phone_key"],
                              [("_seen", F.when(F.col("matchable"), F.col("ts")), "max_before")])
    return seen.filter(F.col("fresh") & (F.col("_seen") > minus_seconds(F.col("ts"), span))).select("message_id")


def phone_matches(leads: DataFrame, as_of: datetime, hours: float = 24) -> DataFrame:
    """For each lead of the last `hours`, the other recent matchable leads sharing its phone key.

    Only leads inside the window take part, so the per-key lists are bounded
    by one window's arrivals of that key.
    """
    now = ts_lit(as_of)
    recent = add_phone_keys(leads.filter((F.col("created_at") > minus_seconds(now, hours * 3600))
                                         & (F.col("created_at") <= now))
                            .select("message_id", "linea", "created_at"))
    lists = (recent.filter(F.col("matchable"))
             .groupBy(F.col("phone_key").alias("_k"))
             .agg(F.collect_list(F.struct((-F.unix_micros("created_at")).alias("o"),
                                          F.col("message_id").alias("m"))).alias("_cands")))
    joined = recent.join(lists, recent["phone_key"] == lists["_k"], "left")
    others = F.filter(F.coalesce(F.col("_cands"), F.array().cast("array<struct<o:bigint,m:string>>")),
                      lambda c: c["m"] != F.col("message_id"))
    ids = F.transform(F.sort_array(others), lambda c: c["m"])
    return joined.select("message_id", "phone_key", F.size(ids).cast("long").alias("match_count"),
                         ids.alias("matches"))


def _accepted_chain(nodes: DataFrame, window_us: int) -> DataFrame:
    """Ids of the accepted sales among `nodes` (matchable sales: _gk, _id, _t), by pointer doubling.

    Each node points to the first node of its group at least the window
    later; the accepted nodes are the chain from each group's first node.
    The chain is marked with doubling: the marked set holds the first 2^k
    chain members and the jump table maps each node to its 2^k-th successor.
    Every round is two equi-joins, and the number of rounds is the log of
    the longest chain, so no group is ever sent to one task.
    """
    spark = nodes.sparkSession
    ranked = with_position(nodes, [F.col("_t"), F.col("_id")], "_p", ["_gk"])
    probes = nodes.select("_gk", (F.col("_t") + F.lit(window_us)).alias("_t"), F.lit(0).alias("_kind"),
                          F.col("_id").alias("_rid"), F.lit(0).alias("_v"))
    data = nodes.select("_gk", "_t", F.lit(1).alias("_kind"), F.col("_id").alias("_rid"), F.lit(1).alias("_v"))
    counted = running_total(probes.unionByName(data), [F.col("_t"), F.col("_kind"), F.col("_rid")], "_c",
                            F.col("_v"), ["_gk"])
    targets = counted.filter("_kind = 0").select(F.col("_gk").alias("_tg"), F.col("_rid").alias("_from"),
                                                 (F.col("_c") + 1).alias("_np"))
    jump = (targets.join(ranked.select(F.col("_gk").alias("_rg"), F.col("_p").alias("_rp"),
                                       F.col("_id").alias("_to")),
                         (F.col("_tg") == F.col("_rg")) & (F.col("_np") == F.col("_rp")))
            .select(F.col("_from").alias("_id"), "_to"))
    jump = materialize(spark, jump, "chain_jump")
    marked = materialize(spark, ranked.filter(F.col("_p") == 1).select("_id"), "chain_marked")
    while jump.limit(1).count() > 0:
        reached = marked.join(jump, "_id").select(F.col("_to").alias("_id"))
        marked = materialize(spark, marked.unionByName(reached).distinct(), "chain_marked")
        jump = materialize(spark, jump.alias("a").join(jump.alias("b"), F.col("a._to") == F.col("b._id"))
                           .select(F.col("a._id").alias("_id"), F.col("b._to").alias("_to")), "chain_jump")
    return marked


def suppress_repeat_sales(sales: DataFrame, seconds: float = 60, phone: str = "cliente_telefono",
                          arrival: str = "created_at", key: str = "id") -> DataFrame:
    """Decide each sale in (arrival, id) order: rejected when the same agent has an accepted sale
    of the same phone key (matchable) less than `seconds` earlier.  Rejected sales start no window.

    A gap of `seconds` or more since the previous sale of the agent and key
    ends a burst.  A burst of one sale is accepted; those of more are decided
    by `_accepted_chain`, so none is ever held by one task however long it is.
    """
    window_us = int(round(seconds * MICROS_PER_SECOND))
    keyed = add_phone_keys(sales.select(key, "agente", phone, arrival), phone=phone)
    cand = keyed.filter(F.col("phone_key").isNotNull() & F.col("agente").isNotNull()).select(
        F.col(key).alias("_id"), "agente", "phone_key", "matchable",
        F.unix_micros(F.col(arrival)).alias("_t"))
    order = [F.col("_t"), F.col("_id")]
    prev = running_aggregates(cand, order, ["agente", "phone_key"], [("_prev", F.col("_t"), "max_before")])
    starts = prev.withColumn("_start", F.coalesce(F.col("_t") - F.col("_prev") >= window_us, F.lit(True)).cast("int"))
    bursts = running_total(starts, order, "_burst", F.col("_start"), ["agente", "phone_key"])
    named = bursts.withColumn("_gk", F.concat_ws("\u0001", "agente", "phone_key", F.col("_burst").cast("string")))
    several = named.groupBy("_gk").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_gk")
    rows = materialize(sales.sparkSession, named.join(several, "_gk", "left_semi")
                       .select("_gk", "_id", "_t", "matchable"), "sale_bursts")
    chain = _accepted_chain(rows.filter("matchable").select("_gk", "_id", "_t"), window_us)
    on_chain = rows.join(chain.select(F.col("_id").alias("_cid"), F.lit(True).alias("_on")),
                         F.col("_id") == F.col("_cid"), "left")
    counted = window_matches(on_chain.select(F.col("_id").alias("rid"), F.col("_gk").alias("phone_key"),
                                             F.coalesce(F.col("_on"), F.lit(False)).alias("w"),
                                             F.timestamp_micros("_t").alias("ts")),
                             seconds, weight="w")
    rejected = counted.filter(F.col("match_count") > 0).select(F.col("rid").alias("_rej")).distinct()
    out = sales.select(key).join(rejected, F.col(key) == F.col("_rej"), "left")
    return out.select(key, F.col("_rej").isNull().alias("accepted"))
