"""Column expressions shared by the operators.

Everything here builds ``Column`` objects from built-in functions, so it stays
inside whole-stage code generation. No Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical movement kinds.
KINDS = ("receipt", "issue", "transfer", "adjustment")
# Kinds whose outgoing rows count as demand.
OUTBOUND_KINDS = ("issue", "transfer")

QTY_SUM = T.DecimalType(28, 4)
QTY_TOTAL = T.DecimalType(38, 4)
AMOUNT_TOTAL = T.DecimalType(38, 2)
RATE = T.DecimalType(28, 9)
BALANCE = T.DecimalType(35, 9)
SAFETY = T.DecimalType(35, 11)
COVER = T.DecimalType(38, 6)
PRICE = T.DecimalType(38, 6)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def dec(value: str | int) -> Column:
    """An exact decimal literal; never a float."""
    return F.lit(Decimal(str(value)))


def canonical_kind(col: str | Column = "kind") -> Column:
    """Movement kind ignoring case and surrounding spaces."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def is_outbound(kind: str | Column = "kind", direction: str | Column = "direction") -> Column:
    """Outgoing issue and transfer rows; receipts and adjustments never count."""
    d = F.col(direction) if isinstance(direction, str) else direction
    return (d == -1) & canonical_kind(kind).isin(*OUTBOUND_KINDS)


def signed(value: str = "qty", direction: str = "direction") -> Column:
    """``direction * value`` without widening the value's integer digits."""
    return F.col(value) * F.col(direction).cast(T.DecimalType(10, 0))


def whole_days(col: str | Column) -> Column:
    """Lead time in whole days, rounded half to even (0.5 -> 0, 1.5 -> 2, 2.5 -> 2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, 0).cast("int")


def half_up_quotient(num: Column, den: Column, scale: int = 6) -> Column:
    """``num / den`` rounded half away from zero; null when ``den`` is 0."""
    return F.round(F.try_divide(num, F.when(den != 0, den)), scale).cast(T.DecimalType(38, scale))


def is_blank(col: Column) -> Column:
    """Null, empty or only white space, counting every Unicode space."""
    return col.isNull() | col.rlike(r"(?U)^\s*$")
