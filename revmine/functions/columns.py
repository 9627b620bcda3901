"""Column expressions shared by the operators.

Apart from :func:`shortest_decimal`, all are built from
``pyspark.sql.functions``, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hex_prefix_int(col: Column | str, digits: int = 7) -> Column:
    """The first ``digits`` hex digits of the MD5 of the UTF-8 text, as a bigint.

    Seven digits give a 28-bit value, so ``a * x`` with a 31-bit ``a`` still
    fits a bigint. The same value is ``('0x' || substr(md5(s), 1, 7))::bigint``
    in DuckDB.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c), 1, digits), 16, 10).cast("bigint")


def clamp(col: Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Bound a value to [lo, hi]; null stays null (``least/greatest`` would not)."""
    return F.when(col < F.lit(lo), F.lit(lo)).when(col > F.lit(hi), F.lit(hi)).otherwise(col)


def round9(col: Column) -> Column:
    """Round a computed weight to 9 decimals, so last-bit noise cannot reorder ties."""
    return F.round(col, 9)


def is_header_row(*cols: str) -> Column:
    """True for rows whose values equal their own column names (stray CSV headers)."""
    cond = None
    for c in cols:
        term = F.col(c) == F.lit(c)
        cond = term if cond is None else (cond & term)
    return F.coalesce(cond, F.lit(False))


@F.pandas_udf(T.StringType())
def _repr_doubles(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else repr(float(v)))


def shortest_decimal(col: Column) -> Column:
    """A double as its shortest round-trip decimal text (``5.0``, ``4.083333333333333``).

    Used only to format report lines; runs in Arrow batches.
    """
    return _repr_doubles(col)
