"""Numeric column expressions: rounding, safe division, equal-width bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """Round a double half to even after scaling, as NumPy does.

    ``rint(x * 10^d) / 10^d``: 1.015 (stored as 1.01499...) gives 1.01,
    0.125 gives 0.12 and 2.675 gives 2.68.  Exact decimals should use
    ``F.bround`` instead.
    """
    scale = float(10**digits)
    return F.rint(_col(x).cast("double") * scale) / scale


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def equal_width_bin(x: Column | str, lo: Column | float, width: Column | float, bins: int) -> Column:
    """1-based bin of ``x`` among ``bins`` equal bins starting at ``lo``.

    The top edge falls in the last bin; a zero width puts everything in bin 1.
    """
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    w_c = width if isinstance(width, Column) else F.lit(float(width))
    raw = F.floor((_col(x).cast("double") - lo_c) / w_c) + 1
    return (
        F.when(w_c <= 0, F.lit(1))
        .otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
        .cast("int")
    )


def finite_or_zero(x: Column | str) -> Column:
    """The value as a double, with NULL, NaN and infinities replaced by 0."""
    d = _col(x).cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(0.0)).otherwise(d)
