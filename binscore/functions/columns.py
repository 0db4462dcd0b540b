"""Row-level column expressions: ratios, flags, day offsets and row statistics.

All are built-in Spark expressions, so they run inside whole-stage codegen.
Each helper has a ``*_sql`` form returning expression text (see
:mod:`binscore.functions.sqltext`) and a Column form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.functions import sqltext as Q


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(name: str) -> str:
    return f"CAST({Q.ident(name)} AS DOUBLE)"


def safe_ratio_sql(num: str, den: str) -> str:
    return f"try_divide({_num(num)}, {_num(den)})"


def safe_ratio(num: str, den: str) -> Column:
    """``num / den`` as double; NULL when either side is NULL or ``den`` is 0."""
    return F.expr(safe_ratio_sql(num, den))


def without_placeholder_sql(name: str, value: int = S.DAYS_EMPLOYED_PLACEHOLDER) -> str:
    return f"nullif({Q.ident(name)}, {int(value)})"


def without_placeholder(name: str, value: int = S.DAYS_EMPLOYED_PLACEHOLDER) -> Column:
    """The column, with the placeholder replaced by NULL."""
    return F.expr(without_placeholder_sql(name, value))


def placeholder_flag_sql(name: str, value: int = S.DAYS_EMPLOYED_PLACEHOLDER) -> str:
    return f"CAST({Q.ident(name)} <=> {int(value)} AS INT)"


def placeholder_flag(name: str, value: int = S.DAYS_EMPLOYED_PLACEHOLDER) -> Column:
    """1 when the column holds the placeholder, else 0 (also for NULL)."""
    return F.expr(placeholder_flag_sql(name, value))


def days_to_years_sql(days_sql: str) -> str:
    return f"(-CAST({days_sql} AS DOUBLE) / {Q.double(S.DAYS_PER_YEAR)})"


def days_to_years(name: str, drop_placeholder: bool = False) -> Column:
    """A negative day offset as a positive number of years."""
    src = without_placeholder_sql(name) if drop_placeholder else Q.ident(name)
    return F.expr(days_to_years_sql(src))


def equals_flag(name: str, value: str) -> Column:
    """1 when the text equals ``value`` exactly, else 0; NULL gives 0."""
    return F.expr(f"CAST({Q.ident(name)} <=> {Q.string(value)} AS INT)")


def in_flag(name: str, values: Sequence[str]) -> Column:
    """1 when the text is exactly one of ``values``, else 0; NULL gives 0."""
    options = ", ".join(Q.string(v) for v in values)
    return F.expr(f"CAST(coalesce({Q.ident(name)} IN ({options}), false) AS INT)")


def present_count_sql(cols: Sequence[str]) -> str:
    return "(" + " + ".join(f"CAST({Q.ident(c)} IS NOT NULL AS INT)" for c in cols) + ")"


def row_mean_sql(cols: Sequence[str]) -> str:
    total = " + ".join(f"coalesce({_num(c)}, 0.0D)" for c in cols)
    return f"try_divide({total}, CAST({present_count_sql(cols)} AS DOUBLE))"


def row_sample_std_sql(cols: Sequence[str]) -> str:
    k = present_count_sql(cols)
    mean = row_mean_sql(cols)
    sq = " + ".join(f"coalesce(pow({_num(c)} - {mean}, 2), 0.0D)" for c in cols)
    return f"CASE WHEN {k} > 1 THEN sqrt(({sq}) / CAST({k} - 1 AS DOUBLE)) END"


def present_count(cols: Sequence[str]) -> Column:
    """How many of ``cols`` are not NULL."""
    return F.expr(present_count_sql(cols))


def row_mean(cols: Sequence[str]) -> Column:
    """Mean of the present values among ``cols``; NULL when none is present."""
    return F.expr(row_mean_sql(cols))


def row_sample_std(cols: Sequence[str]) -> Column:
    """Sample deviation of the present values; NULL with fewer than two."""
    return F.expr(row_sample_std_sql(cols))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi], keeping NULL as NULL (``greatest`` alone would not)."""
    x = col_(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def sigmoid(z: str | Column, bound: float = 35.0) -> Column:
    """Logistic function of ``z`` clipped to ±bound."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-clip(z, -bound, bound)))
