"""Text helpers shared by the normalisation and audit jobs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def credit_tokens(artist_names: Column) -> Column:
    """Split a credit line at every comma; a null or empty line gives no tokens.

    Order, repeats and empty tokens are kept. Trimming is left to the caller.
    """
    return F.split(F.nullif(artist_names, F.lit("")), ",", -1)


def trim_spaces(c: Column) -> Column:
    """Strip U+0020 at both ends only (tabs and other white space stay)."""
    return F.trim(c)


@F.pandas_udf(T.StringType())
def casefold_trimmed(s: pd.Series) -> pd.Series:
    """Unicode normal form for near-duplicate names: strip white space, then case-fold.

    Python's ``str.casefold`` implements full Unicode case folding (``ß`` → ``ss``,
    final sigma → sigma), which no JVM-side string function offers. Callers apply it
    to distinct values only.
    """
    return s.map(lambda v: None if v is None else v.strip().casefold())


def null_safe_on(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition equating ``columns`` with nulls equal to nulls."""
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
