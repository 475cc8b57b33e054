"""String helpers that keep the stored text's meaning exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around values: ASCII blanks and line breaks, no-break and other Unicode spaces.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff")


def strip_ws(col: Column) -> Column:
    """Remove white space, newlines included, from both ends (Spark's `trim` keeps newlines)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def blank_to_null(col: Column) -> Column:
    """NULL for NULL or ''; other text unchanged."""
    return F.when(col != "", col)


def cell(col: Column) -> Column:
    """A spreadsheet cell: NULL or '' gives NULL, other text is trimmed (a blank cell gives '')."""
    return F.when(col.isNotNull() & (col != ""), strip_ws(col))


def coalesce_nonempty(*cols: Column) -> Column:
    """The first value that is neither NULL nor ''."""
    return F.coalesce(*[blank_to_null(c) for c in cols])
