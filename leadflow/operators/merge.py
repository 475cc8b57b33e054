"""Table-level writes: new rows in the stored schema, keyed overlays and key derivation.

Stored tables are never changed in place.  An operator returns the new
table as a DataFrame: the old rows, with the columns a change touches
replaced through a join on the key, plus any new rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def record_id(key: Column, salt: str = "") -> Column:
    """A UUID-shaped id derived from a business key alone, so retries and replays agree."""
    h = F.md5(F.concat(F.lit(salt), key) if salt else key)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Column] | None = None,
            keep: Sequence[str] = ()) -> DataFrame:
    """Select `df` in the column order and types of `schema`, after the `keep` columns.

    Missing columns take their value from `defaults`, else a typed NULL;
    other extra columns are dropped.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = [F.col(k) for k in keep]
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def overlay(base: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
            change_key: str | None = None) -> DataFrame:
    """Replace `columns` of the rows of `base` whose `key` appears in `changes`.

    `changes` holds one row per key with the new values (NULL included);
    rows of `base` without a change keep their values.  Column order and
    types of `base` are kept.
    """
    ck = change_key or key
    renamed = changes.select(F.col(ck).alias("_ov_key"), F.lit(True).alias("_ov_hit"),
                             *[F.col(c).alias(f"_ov_{c}") for c in columns])
    joined = base.join(renamed, F.col(key) == F.col("_ov_key"), "left")
    out = []
    types = dict((f.name, f.dataType) for f in base.schema.fields)
    for name in base.columns:
        if name in columns:
            out.append(F.when(F.col("_ov_hit"), F.col(f"_ov_{name}").cast(types[name]))
                       .otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)




def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring an older table to the current schema: a missing `role` becomes 'AGENT', any other
    missing column a typed NULL; present columns keep their values."""
    return conform(df, schema, {"role": F.lit("AGENT")})
