"""Phone keys used by every duplicate check.

The key is the last eight ASCII digits of the phone as typed (all of them if
fewer).  Stored phones are compared by their last eight raw characters, so
a stored phone is findable only when that raw suffix equals its own key;
`matchable` carries that fact so that duplicate checks can partition by the
key alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_DIGITS = 8


def phone_key(raw: Column) -> Column:
    digits = F.regexp_replace(raw, "[^0-9]", "")
    return F.when(digits != "", F.substring(digits, -KEY_DIGITS, KEY_DIGITS))


def matchable(raw: Column, key: Column, normalize_stored: bool = False) -> Column:
    if normalize_stored:
        return key.isNotNull()
    suffix = F.substring(raw, -KEY_DIGITS, KEY_DIGITS)
    return F.coalesce(key.isNotNull() & (suffix == key), F.lit(False))
