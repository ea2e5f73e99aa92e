"""Column expressions shared by the operators.

Everything here builds JVM-side expressions, so callers stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrisk.spec import DAY_ZERO_MICROS, MICROS_PER_DAY


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_nan_or_null(c: str | Column) -> Column:
    c = col(c)
    return c.isNull() | F.isnan(c)


def is_bad_cell(c: str | Column) -> Column:
    """A metric cell that cannot be used: null, NaN or negative."""
    c = col(c)
    return c.isNull() | F.isnan(c) | (c < 0)


def valid_number(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A uniform 60-bit integer from the seed and the key columns.

    The first 15 hex digits of an MD5 digest: independent of partitioning
    and reproducible by any engine with MD5, which makes random draws and
    splits repeatable.
    """
    parts = [F.lit(str(seed))] + [col(c).cast("string") for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def safe_div(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` as a double, or ``default`` when ``den`` is 0 (ANSI mode raises otherwise)."""
    fallback = F.lit(default).cast("double")
    return F.when(den == 0, fallback).otherwise(num.cast("double") / den.cast("double"))


def f_beta(precision: str | Column, recall: str | Column, beta: float | Column) -> Column:
    """``(1 + b^2) P R / (b^2 P + R)``, 0 when ``P + R = 0``."""
    p, r = col(precision), col(recall)
    b2 = (beta if isinstance(beta, Column) else F.lit(float(beta))) ** 2
    return F.when(p + r == 0, F.lit(0.0)).otherwise((1 + b2) * p * r / (b2 * p + r))


def day_start_micros(day: str | Column) -> Column:
    """Microseconds since the Unix epoch at the start of day number ``day``."""
    return F.lit(DAY_ZERO_MICROS) + col(day).cast("long") * F.lit(MICROS_PER_DAY)


def whole_days_between(day: str | Column, ts: str | Column) -> Column:
    """Whole days from the start of day number ``day`` to ``ts``, rounded down."""
    delta = F.unix_micros(col(ts)) - day_start_micros(day)
    return F.floor(delta / F.lit(MICROS_PER_DAY)).cast("long")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def array_of(cols: Sequence[str]) -> Column:
    return F.array(*[F.col(c) for c in cols])
