"""Distributed positions and running totals over an ordered table.

`row_number()` over an unpartitioned window, or over a window partitioned
by a hot key, sends every row of the table (or of that key) to one task.
`running_total` avoids both:

1. range-partition on (group, order): the composite key is unique, so even
   a key that holds a third of all rows is cut into many range partitions;
2. a running total inside each (range partition, group) slice;
3. the totals of earlier slices of the same group, added back by a join on
   (partition, group).  Only the first group of a range partition can
   continue from an earlier one, so that table has at most one row per
   partition and is broadcast.

The tagged slices are checkpointed to the shared checkpoint folder: the
partition tag is physical, so every later read must see the same tags, and
the checkpoint also cuts the lineage for retries.

Positions are running counts; windowed counts are differences of running
totals.  Both are exact and independent of the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import checkpoint_root

_PID, _CUM, _TOT, _PRIOR = "_rt_pid", "_rt_cum", "_rt_tot", "_rt_prior"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_total(df: DataFrame, order: Sequence[Column], name: str,
                  value: Column | None = None, group: Sequence[str] = (),
                  inclusive: bool = True, partitions: int | None = None) -> DataFrame:
    """Add `name`, the running sum of `value` (default 1, NULL counting 0) within `group` in `order`.

    `order` must make rows unique within a group (end it with the key), so
    that results do not depend on partitioning.  With `inclusive=False` the
    current row's own value is left out.
    """
    n = partitions or _partitions(df)
    val = F.coalesce((value if value is not None else F.lit(1)).cast("long"), F.lit(0))
    group_cols = [F.col(g) for g in group]
    ranged = (df.withColumn("_rt_val", val)
                .repartitionByRange(n, *group_cols, *order)
                .withColumn(_PID, F.spark_partition_id()))
    slice_keys = [_PID, *group]
    w = (Window.partitionBy(*slice_keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The partition tag must be the same wherever it is read; checkpointing the
    # tagged slices (into the shared checkpoint folder) fixes it once.
    checkpoint_root(df.sparkSession)
    sliced = ranged.withColumn(_CUM, F.sum("_rt_val").over(w)).checkpoint(eager=True)
    totals = sliced.groupBy(*slice_keys).agg(F.sum("_rt_val").alias(_TOT))
    prior_w = (Window.partitionBy(*group).orderBy(_PID)
               .rowsBetween(Window.unboundedPreceding, -1))
    renamed = [f"_rt_k{i}" for i in range(len(slice_keys))]
    priors = totals.select(
        *[F.col(k).alias(r) for k, r in zip(slice_keys, renamed)],
        F.sum(_TOT).over(prior_w).alias(_PRIOR)).filter(F.col(_PRIOR).isNotNull())
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(slice_keys, renamed)]
    joined = sliced.join(F.broadcast(priors), cond, "left").drop(*renamed)
    total = F.col(_CUM) + F.coalesce(F.col(_PRIOR), F.lit(0))
    if not inclusive:
        total = total - F.col("_rt_val")
    return joined.withColumn(name, total).drop(_PID, _CUM, _PRIOR, "_rt_val")


def running_aggregates(df: DataFrame, order: Sequence[Column], group: Sequence[str],
                       specs: Sequence[tuple[str, Column, str]], partitions: int | None = None) -> DataFrame:
    """Add one running aggregate per (name, value, kind) within `group` in `order`, in one pass.

    `kind` is 'sum', 'max' (the current row included) or 'max_before' (rows
    strictly before it).  A max of a struct whose first field is the order
    key and which is NULL on rows to skip gives "the last value so far".
    The slicing is that of `running_total`, so a hot group is spread over
    many tasks.
    """
    n = partitions or _partitions(df)
    group_cols = [F.col(g) for g in group]
    vals = {f"_ra_v{i}": v for i, (_, v, _) in enumerate(specs)}
    ranged = (df.withColumns(vals).repartitionByRange(n, *group_cols, *order)
              .withColumn(_PID, F.spark_partition_id()))
    slice_keys = [_PID, *group]
    upto = Window.partitionBy(*slice_keys).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)
    before = Window.partitionBy(*slice_keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = {}
    for i, (_, _, kind) in enumerate(specs):
        v = F.col(f"_ra_v{i}")
        local[f"_ra_l{i}"] = (F.sum(v) if kind == "sum" else F.max(v)).over(before if kind == "max_before" else upto)
    checkpoint_root(df.sparkSession)
    sliced = ranged.withColumns(local).checkpoint(eager=True)
    totals = sliced.groupBy(*slice_keys).agg(*[
        (F.sum(f"_ra_v{i}") if kind == "sum" else F.max(f"_ra_v{i}")).alias(f"_ra_t{i}")
        for i, (_, _, kind) in enumerate(specs)])
    prior_w = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    renamed = [f"_ra_k{i}" for i in range(len(slice_keys))]
    priors = totals.select(*[F.col(k).alias(r) for k, r in zip(slice_keys, renamed)], *[
        (F.sum(f"_ra_t{i}") if kind == "sum" else F.max(f"_ra_t{i}")).over(prior_w).alias(f"_ra_p{i}")
        for i, (_, _, kind) in enumerate(specs)], F.count(F.lit(1)).over(prior_w).alias("_ra_n")) \
        .filter("_ra_n > 0").drop("_ra_n")
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(slice_keys, renamed)]
    joined = sliced.join(F.broadcast(priors), cond, "left").drop(*renamed)
    outs = {}
    for i, (name, _, kind) in enumerate(specs):
        loc, pri = F.col(f"_ra_l{i}"), F.col(f"_ra_p{i}")
        if kind == "sum":
            outs[name] = F.coalesce(loc, F.lit(0)) + F.coalesce(pri, F.lit(0))
        else:
            outs[name] = F.when(loc.isNull(), pri).when(pri.isNull(), loc).otherwise(F.greatest(loc, pri))
    drop = [_PID, *vals, *local, *[f"_ra_p{i}" for i in range(len(specs))]]
    return joined.withColumns(outs).drop(*drop)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  group: Sequence[str] = ()) -> DataFrame:
    """1-based place of each row in `order`, over the whole table or within `group`."""
    return running_total(df, order, name, None, group)


def with_previous(df: DataFrame, order: Sequence[Column], group: Sequence[str],
                  columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's `columns` within `group` in `order` (NULL for the first row).

    Equivalent to `lag` over a window partitioned by `group`, but joined on
    (group, position) so that a hot group is not sent to one task.
    """
    ranked = with_position(df, order, "_wp_pos", group)
    renamed = {g: f"_wp_g{i}" for i, g in enumerate(group)}
    prev = ranked.select(*[F.col(g).alias(r) for g, r in renamed.items()],
                         (F.col("_wp_pos") + 1).alias("_wp_next"),
                         *[F.col(c).alias(prefix + c) for c in columns])
    cond = [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()]
    cond.append(F.col("_wp_pos") == F.col("_wp_next"))
    return ranked.join(prev, cond, "left").drop("_wp_next", *renamed.values())


def carry_forward(df: DataFrame, order: Sequence[Column], group: Sequence[str], flag: str,
                  columns: Sequence[str], prefix: str = "last_") -> DataFrame:
    """Add, per row, `columns` of the latest row so far (itself included) whose `flag` is true.

    Like `last(col, ignorenulls=True)` over a running window partitioned by
    `group`, but computed as a running count of flagged rows joined to the
    flagged rows by (group, count), so a hot group is spread over tasks.
    Rows before the first flagged row get NULLs.
    """
    counted = running_total(df, order, "_cf_n", F.col(flag).cast("int"), group)
    renamed = {g: f"_cf_g{i}" for i, g in enumerate(group)}
    flagged = (counted.filter(F.col(flag))
               .select(*[F.col(g).alias(r) for g, r in renamed.items()],
                       F.col("_cf_n").alias("_cf_m"), *[F.col(c).alias(prefix + c) for c in columns]))
    cond = [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()]
    cond.append(F.col("_cf_n") == F.col("_cf_m"))
    return counted.join(flagged, cond, "left").drop("_cf_m", *renamed.values())
